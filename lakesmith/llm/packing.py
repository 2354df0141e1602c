"""Pack tokenized documents into training sequences of a fixed length.

How many pieces there are of each length is a table of at most ``size`` rows,
whatever the number of documents.  The packing is planned on it: each longest
piece looks up its exact complement, first among single lengths, then among
sums of two and of three, and uses it as often as both sides last; what has no
complement is filled with the longest pieces that fit.  The plan is then a few
thousand kinds of sequences with a number of uses each, and every piece finds its
place by its rank among the pieces of its length.
"""

from __future__ import annotations

import itertools
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesmith.llm.shared import landed
from lakesmith.sources.tables import read_table

END_ID = 1
SEQUENCE_TOKENS = 4096
#: Words whose ids a worker remembers, and how many new ones are held apart before they join the others.
CACHED_WORDS = 1_200_000
RECENT_WORDS = 150_000
#: Characters of texts that are encoded together, about, and new words that the tokenizer reads as one text.
CHUNK_CHARS = 2_000_000
JOINED_WORDS = 500
#: ASCII marks that are tokens of their own behind a letter or digit.  An apostrophe may
#: start an ending such as 's, and > may end the name of a special token.
MARKS = r"""!"#$%&()*+,-./:;<=?@[\]^_`{|}~"""


class WordStore:
    """Token ids of many words, in about 35 bytes a word: words are known by their 64-bit hashes."""

    def __init__(self):
        self.ids = bytearray()
        #: Hashes in order, with the place and the number of their ids.
        self.old = self.recent = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32))

    def __len__(self) -> int:
        return len(self.old[0]) + len(self.recent[0])

    def find(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each word start, and how many they are; -1 for unknown words."""
        wanted = np.fromiter(map(hash, words), np.int64, len(words))
        order = np.argsort(wanted)
        wanted = wanted[order]
        starts, sizes = np.zeros(len(words), np.int64), np.full(len(words), -1, np.int32)
        for hashes, own_starts, own_sizes in (self.old, self.recent):
            if len(hashes):
                at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
                found = hashes[at] == wanted
                starts[order[found]], sizes[order[found]] = own_starts[at[found]], own_sizes[at[found]]
        return starts, sizes

    def read(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The ids at the given places, one after the other."""
        ends = np.cumsum(sizes, dtype=np.int64)
        at = np.repeat(starts - ends + sizes, sizes)
        at += np.arange(len(at))
        return np.frombuffer(self.ids, "<u4")[at]

    def add(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        """Remember different words that are not in the store; their ids stand one after the other."""
        starts = len(self.ids) // 4 + np.cumsum(sizes, dtype=np.int64) - sizes
        self.ids += ids.astype("<u4").tobytes()
        self.recent = self._merged(self.recent, (np.fromiter(map(hash, words), np.int64, len(words)), starts, sizes.astype(np.int32)))
        if len(self.recent[0]) > RECENT_WORDS:
            self.old, self.recent = self._merged(self.old, self.recent), tuple(column[:0] for column in self.recent)

    @staticmethod
    def _merged(*parts: tuple) -> tuple:
        columns = [np.concatenate(column) for column in zip(*parts)]
        order = np.argsort(columns[0], kind="stable")
        return tuple(column[order] for column in columns)


class WordEncoder:
    """Token ids of texts by a tokenizer that never joins words across white space.

    Each word is encoded once while it is remembered, together with the words that
    are new in the same texts; marks behind a word are encoded apart from it and
    capital letters are read as small ones, so both need no new word.
    Ids come as little-endian unsigned 32-bit bytes.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.store = WordStore()
        vocabulary, suffix = self.tokenizer.get_vocab(), getattr(self.tokenizer.model, "end_of_word_suffix", None)
        #: Whether a token ends a word, if the tokenizer tells.
        self.ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        ends = np.cumsum([len(text or "") for text in texts])
        for chunk in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends // CHUNK_CHARS)) + 1):
            yield from self._encoded([texts[i] or "" for i in chunk])

    def _encoded(self, texts: list[str]) -> list[bytes]:
        data = pa.array(texts, pa.large_string())
        # Small letters, unless a special token's name could be made by that.
        split = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(data, "<|"), data, pc.ascii_lower(data)))
        words = split.flatten().dictionary_encode()
        different, word = words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy()
        if len(self.store) > CACHED_WORDS:
            self.store = WordStore()
        starts, sizes = self.store.find(different)
        new = np.flatnonzero(sizes < 0)
        if len(new):
            fresh = [different[i] for i in new.tolist()]
            self._learn(fresh)
            starts[new], sizes[new] = self.store.find(fresh)
        sizes = sizes[word]
        ids = self.store.read(starts[word], sizes).tobytes()
        cuts = 4 * np.append(0, np.cumsum(sizes, dtype=np.int64))[split.offsets.to_numpy()]
        return [ids[start:end] for start, end in itertools.pairwise(cuts.tolist())]

    def _learn(self, words: list[str]) -> None:
        """Put new words in the store."""
        marked = [(w, stem, w[len(stem):]) for w in words if (stem := w.rstrip(MARKS)) != w and stem[-1:].isalnum()]
        parts = {*words}.difference(w for w, _, _ in marked)
        others = [*{part for _, *both in marked for part in both}.difference(parts)]
        parts.update(itertools.compress(others, (self.store.find(others)[1] < 0).tolist()))
        letters = [w for w in parts if w.isalpha()]
        for start in range(0, len(letters), 100 * JOINED_WORDS):
            self._learn_letters(letters[start:start + 100 * JOINED_WORDS])
        self._learn_single([w for w in parts if not w.isalpha()])
        if marked:
            starts, sizes = self.store.find([part for _, *both in marked for part in both])
            self.store.add([w for w, _, _ in marked], self.store.read(starts, sizes), sizes.reshape(-1, 2).sum(axis=1))

    def _learn_letters(self, words: list[str]) -> None:
        """Words of letters are read as texts of many words, if each of them ends in one token that tells so."""
        texts = [words[start:start + JOINED_WORDS] for start in range(0, len(words), JOINED_WORDS)]
        found = self.tokenizer.encode_batch_fast([" ".join(text) for text in texts], add_special_tokens=False)
        told, ids, sizes = [], [], []
        for text, encoding in zip(texts, found):
            own = np.array(encoding.ids, np.uint32)
            stops = np.flatnonzero(self.ends[own]) + 1
            if len(stops) == len(text) and stops[-1] == len(own):
                told += text
                ids.append(own)
                sizes.append(np.diff(stops, prepend=0))
            else:
                self._learn_single(text)
        if told:
            self.store.add(told, np.concatenate(ids), np.concatenate(sizes))

    def _learn_single(self, words: list[str]) -> None:
        for start in range(0, len(words), 10_000):
            part = words[start:start + 10_000]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            self.store.add(part, np.fromiter(itertools.chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, which the next tasks use too."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str, text_col: str, size: int,
                 keep_ids: bool) -> DataFrame:
    """One row per piece: documents with an end token, cut only where longer than ``size``."""
    fields = f"{id_col} {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length long, " \
             "ids_crc32 long, task int, rank_in_task long" + ", ids binary" * keep_ids

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, ranks, task = word_encoder(tokenizer), Counter(), TaskContext.get().partitionId()
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = []
                part = batch.iloc[first:first + 500]
                for doc_id, ids in zip(part[id_col], encoder.encode(part[text_col].tolist())):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * size)):
                        data = ids[start:start + 4 * size]
                        length = len(data) // 4
                        rows.append((doc_id, piece, start // 4, length, zlib.crc32(data), task, ranks[length])
                                    + (data,) * keep_ids)
                        ranks[length] += 1
                yield pd.DataFrame(rows, columns=[f.split()[0] for f in fields.split(", ")])

    return docs.select(id_col, text_col).mapInPandas(cut, fields)


def sequence_plan(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Kinds of sequences, as the lengths in them, and how often each is used.

    All pieces are used: ``counts`` is how many there are of each length.
    """
    left = {length: n for length, n in counts.items() if n}
    plan = []
    pairs = _PairSums(left)
    for longest in sorted(left, reverse=True):
        while left.get(longest):
            kind = Counter([longest])
            gap = size - longest
            while gap:
                fill = _exact(left, kind, gap, pairs)
                if fill:
                    kind.update(fill)
                    break
                fitting = next((n for n in range(min(gap, longest), 0, -1) if left.get(n, 0) > kind[n]), None)
                if fitting is None:
                    break
                kind[fitting] += 1
                gap -= fitting
            times = min(left[n] // used for n, used in kind.items())
            plan.append((tuple(sorted(kind.elements(), reverse=True)), times))
            for n, used in kind.items():
                left[n] -= times * used
                if not left[n]:
                    del left[n]
                    pairs.stale = True
    return plan


class _PairSums:
    """All sums of two available lengths, as the set bits of one number."""

    def __init__(self, left: dict[int, int]):
        self.left, self.stale, self.sums = left, True, 0

    def __contains__(self, total: int) -> bool:
        if self.stale:
            single = sum(1 << n for n in self.left)
            self.sums, self.stale = 0, False
            for n in self.left:
                self.sums |= single << n
        return bool(self.sums >> total & 1)


def _exact(left: dict[int, int], used: Counter, gap: int, pairs: _PairSums) -> tuple[int, ...] | None:
    """One, two or three available lengths that fill the gap exactly."""
    if left.get(gap, 0) > used[gap]:
        return (gap,)

    def pair(total: int, also: int = 0) -> tuple[int, int] | None:
        if total not in pairs:
            return None
        for a in range(total - 1, (total - 1) // 2, -1):
            b = total - a
            if (left.get(a, 0) > used[a] + (a == also) + (a == b)
                    and left.get(b, 0) > used[b] + (b == also)):
                return a, b
        return None

    if found := pair(gap):
        return found
    for a in sorted((n for n in left if n < gap - 1 and 3 * n >= gap), reverse=True):
        if left[a] > used[a] and (found := pair(gap - a, a)):
            return (a, *found)
    return None


def pack(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
         size: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """``id, piece, start, length, ids_crc32, sequence_id, offset``: where each piece of each document goes.

    ``tokenizer`` is the path of a tokenizer file, by default ``word_bpe_49k.json``
    in the folder that TOKENIZER_DIR names; ``keep_ids`` adds the token ids, as
    little-endian unsigned 32-bit bytes.  A null or empty text is its end token.
    Repeated rows and null ids are packed like others; an empty table gives an
    empty result.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = landed(token_pieces(docs, tokenizer, id_col, text_col, size, keep_ids), "pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = by_task.select("task", "length", (F.sum("n").over(
        Window.partitionBy("length").orderBy("task")) - F.col("n")).alias("before"))
    counts = {row.length: row.n for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    keys, sequences, offsets = [], [], []
    next_rank, next_sequence = Counter(), 0
    for kind, times in sequence_plan(counts, size):
        offset = 0
        for length in kind:
            keys.append((length << 44) + next_rank[length])
            sequences.append(next_sequence - next_rank[length])
            offsets.append(offset)
            next_rank[length] += times
            offset += length
        next_sequence += times
    order = np.argsort(keys)
    keys, sequences, offsets = (np.array(x, np.int64)[order] for x in (keys, sequences, offsets))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy() << 44) + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + rank.to_numpy(), "offset": offsets[at]})

    return (pieces.join(before, ["task", "length"])
            .withColumn("place", place("length", F.col("rank_in_task") + F.col("before")))
            .select(id_col, "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset",
                    *["ids"] * keep_ids))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of all documents in sequences of 4096 tokens."""
    return pack(read_table(spark, data_dir, "documents", "doc_id", "text"))
