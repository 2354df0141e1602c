"""Personal data in texts: fixed patterns, and a linear-chain conditional random field.

The patterns find well-formed addresses and numbers.  The random field reads
the words of a line by their shapes (``+9 (999)`` and the like) and finds
values that are written otherwise; its weights come from a small labelled
table.  What it finds must still hold enough digits, pass the check digit, or
name a mail host, so it adds few false spans.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Sentences with marked personal data; names and values are invented.
LABELLED = """\
please call [phone 555-201-7788] before noon or write a letter
my number is [phone (555) 301 4477] and I am home after six
ring [phone 0049 555 3012345] for the office in the old town
phone [phone 555.410.9921] or fax the form to the front desk
tel [phone 1 555 601 2200] is open on 12 days in May
mobile: [phone 0033 5 55 12 34 56] , desk 14 on floor 3
write to [email anna(at)mail.example.org] for the list
contact [email jo(at)example.org] or come to room 12
send it to [email k.lee[at]example.com] by the end of 2019
mail [email sam@example] is no longer read by us
reach me at [email max (at) example.net] any day
pay with [card 4000/0000/0000/0002] at the counter today
card [card 4000.0000.0000.0002] was charged 25.00 on Monday
the number [card 4000_0000_0000_0002] is printed on the front
the host [ip 10-0-0-12] did not answer in 30 seconds
server [ip 10,0,0,12] was moved to rack 7 in 2021
the price rose from 12.50 to 14.75 in 2018 and fell by 3.2% in 2019
there were 1,204 people at 10:30 on 2020-01-15 in the hall
version 2.4.1 was followed by 2.4.2 and 3.0 within 12 weeks
see pages 120-134 of volume 12 , number 4 , and figure 3
the key is 04dbebab91ab85687d33eeaaf9ac699e and the id 88123
order 100200300 was sent on 3/4/2021 with 12 boxes of 500 g
we met at the market and went home at nine with the others
the results are in table 7 and the sum is 1000000 in all cases
"""

MARK = re.compile(r"\[(email|ip|card|phone) (.*?)\](?= |$)")
WORD = re.compile(r"\S+")
SPACE = re.compile(r"\s")
TAGS = ("other",) + tuple(f"{part}-{kind}" for kind in KINDS for part in ("first", "next"))
SHAPES = 4096
WINDOW = (-2, -1, 0, 1, 2)
#: What every span holds that the random field may add, and how far around it the words are read.
SIGN = re.compile(r"[0-9@]|\(at\)|\[at\]")
REACH = 60


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of well-formed values, each kind searched by itself from left to right.

    A match that fails its check is dropped and the search goes on behind it.
    """
    found = []
    done = at = 0
    while (at := text.find("@", at)) >= 0:
        name = text[done:at]
        start = at - (len(name) - len(name.rstrip(LOCAL_CHARS)))
        done = at = at + 1
        if start < at - 1 and (host := MAIL_HOST.match(text, at)):
            found.append((start, host.end(), "email"))
            done = at = host.end()
    for match in IP.finditer(text):
        if all(len(digits := part.lstrip("0")) < 4 and int(digits or 0) <= 255 for part in match[0].split(".")):
            found.append((*match.span(), "ip"))
    for match in CARD.finditer(text):
        digits = _digits(match[0]) if len(match[0]) < 40 else ""
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((*match.span(), "card"))
    for match in PHONE.finditer(text):
        if 10 <= len(_digits(match[0])) <= 15:
            found.append((*match.span(), "phone"))
    return sorted(found, key=_order)


def _order(span: tuple[int, int, str]) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


def shape(word: str) -> int:
    """A number for the look of a word: letters and digits by kind, runs of over four cut short."""
    look = re.sub("[0-9]", "9", re.sub(r"[^\W\d_]", "a", word.lower() if len(word) < 5 else word))
    known = word.lower() if word.lower() in CUES else re.sub(r"(.)\1{4,}", r"\1\1\1\1+", look[:40])
    return int.from_bytes(hashlib.blake2b(known.encode(), digest_size=4).digest()) % SHAPES


CUES = {"(at)", "[at]", "call", "phone", "tel", "mail", "card", "number", "server", "host"}


class ShapeField:
    """A linear-chain conditional random field over the shapes of a word and its neighbours."""

    def __init__(self, labelled: str = LABELLED, steps: int = 150, rate: float = 0.2, decay: float = 1e-3):
        lines = [self._tagged(line) for line in labelled.splitlines()]
        self.emit = np.zeros((len(WINDOW), SHAPES + 1, len(TAGS)))
        self.move = np.zeros((len(TAGS), len(TAGS)))
        squares = [np.full_like(w, 1e-8) for w in (self.emit, self.move)]
        for _ in range(steps):
            slopes = [-decay * w for w in (self.emit, self.move)]
            for shapes, tags in lines:
                self._add_slope(shapes, tags, slopes)
            for weights, slope, square in zip((self.emit, self.move), slopes, squares):
                square += slope ** 2
                weights += rate * slope / np.sqrt(square)
        self.shapes: dict[str, int] = {}

    @staticmethod
    def _tagged(line: str) -> tuple[np.ndarray, np.ndarray]:
        words, tags, done = [], [], 0
        for mark in [*MARK.finditer(line), None]:
            plain = line[done:mark.start() if mark else None].split()
            words += plain
            tags += [0] * len(plain)
            if mark:
                inside = mark[2].split()
                first = TAGS.index(f"first-{mark[1]}")
                words += inside
                tags += [first] + [first + 1] * (len(inside) - 1)
                done = mark.end()
        return np.array([shape(w) for w in words]), np.array(tags)

    @staticmethod
    def _around(shapes: np.ndarray) -> np.ndarray:
        """Shapes of each word's neighbours, along the last axis; ``SHAPES`` outside the line."""
        edge = np.full((*shapes.shape[:-1], 2), SHAPES)
        wide = np.concatenate([edge, shapes, edge], axis=-1)
        return np.stack([wide[..., 2 + i:wide.shape[-1] - 2 + i] for i in WINDOW])

    def scores(self, shapes: np.ndarray) -> np.ndarray:
        return sum(weights[near] for weights, near in zip(self.emit, self._around(shapes)))

    def _add_slope(self, shapes: np.ndarray, tags: np.ndarray, slopes: list[np.ndarray]) -> None:
        """Add observed minus expected counts of one line, by the forward-backward recursion."""
        scores = self.scores(shapes)
        n = len(tags)
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for i in range(1, n):
            ahead[i] += np.logaddexp.reduce(ahead[i - 1][:, None] + self.move, axis=0)
        for i in range(n - 2, -1, -1):
            behind[i] = np.logaddexp.reduce(self.move + scores[i + 1] + behind[i + 1], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        slope = -np.exp(ahead + behind - total)
        slope[np.arange(n), tags] += 1
        for k, near in enumerate(self._around(shapes)):
            np.add.at(slopes[0][k], near, slope)
        for i in range(1, n):
            slopes[1][tags[i - 1], tags[i]] += 1
            slopes[1] -= np.exp(ahead[i - 1][:, None] + self.move + scores[i] + behind[i] - total)

    def decode(self, lines: list[list[str]]) -> Iterator[np.ndarray]:
        """The best tags of each line by Viterbi's recursion, over lines of like length together."""
        order = sorted(range(len(lines)), key=lambda i: len(lines[i]))
        tags: list[np.ndarray] = [np.empty(0, int)] * len(lines)
        while order:
            longest = len(lines[order[-1]])
            rows_at_once = max(1, 50_000 // longest)
            order, part = order[:-rows_at_once], order[-rows_at_once:]
            shapes = np.full((len(part), longest), SHAPES)
            for row, i in enumerate(part):
                shapes[row, :len(lines[i])] = [self._shape(w) for w in lines[i]]
            scores = self.scores(shapes)
            best, back = scores[:, 0], np.zeros((longest, len(part), len(TAGS)), np.int8)
            lasts = np.array([len(lines[i]) - 1 for i in part])
            ends = best.argmax(axis=1)
            for at in range(1, longest):
                ways = best[:, :, None] + self.move
                back[at] = ways.argmax(axis=1)
                best = ways.max(axis=1) + scores[:, at]
                ends = np.where(lasts == at, best.argmax(axis=1), ends)
            path = np.zeros((longest, len(part)), np.int64)
            rows, tag = np.arange(len(part)), ends
            for at in range(longest - 1, -1, -1):
                tag = np.where(at >= lasts, ends, back[min(at + 1, longest - 1), rows, tag])
                path[at] = tag
            for row, i in enumerate(part):
                tags[i] = path[:len(lines[i]), row]
        yield from tags

    def _shape(self, word: str) -> int:
        if word not in self.shapes:
            if len(self.shapes) > 200_000:
                self.shapes.clear()
            self.shapes[word] = shape(word)
        return self.shapes[word]


def plausible(kind: str, text: str) -> bool:
    """Whether a span that the random field found can be what it was taken for."""
    digits = _digits(text)
    if kind == "email":
        return bool(re.search(r"[A-Za-z0-9] ?(?:@|[(\[]at[)\]]|\bat\b) ?[A-Za-z0-9]", text))
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return 10 <= len(digits) <= 15 and not re.search(r"[^\W\d_]", text) and bool(re.search(r"[0-9][^0-9]+[0-9]", text))


def _worth_reading(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of lines around signs of personal data, cut at white space."""
    done, sign = 0, SIGN.search(text)
    while sign:
        start = max(done, sign.start() - REACH)
        start = max(start, text.rfind("\n", start, sign.start()) + 1)
        if start > 0 and not text[start - 1].isspace():
            start = next((m.end() for m in [SPACE.search(text, start, sign.start())] if m), start)
        end = sign.end()
        while sign and sign.start() - end <= REACH and "\n" not in text[end:sign.start()]:
            end = sign.end()
            sign = SIGN.search(text, end)
        space = SPACE.search(text, min(len(text), end + REACH))
        line = text.find("\n", end, end + REACH)
        done = line if line >= 0 else space.start() if space else len(text)
        yield start, done
        sign = SIGN.search(text, done)


def found_spans(texts: list[str], field: ShapeField) -> Iterator[tuple[list, list]]:
    """For each text the spans of the patterns, and those with the random field's added.

    A span of the field that touches one of the patterns is left out.
    """
    base = [pattern_spans(text) for text in texts]
    lines, places = [], []
    for i, text in enumerate(texts):
        for start, end in _worth_reading(text):
            words = [m.span() for m in WORD.finditer(text, start, end)]
            places.append((i, words))
            lines.append([text[a:b] for a, b in words])
    added: list[list] = [[] for _ in texts]
    for (i, words), tags in zip(places, field.decode(lines)):
        text, starts = texts[i], None
        for at in np.flatnonzero(tags % 2 == 1).tolist():
            last = at
            while last + 1 < len(tags) and tags[last + 1] == tags[at] + 1:
                last += 1
            start, end = words[at][0], words[last][1]
            while end > start and text[end - 1] in ".,;:!?#*$%&":
                end -= 1
            kind = KINDS[(tags[at] - 1) // 2]
            if plausible(kind, text[start:end]):
                if starts is None:
                    starts = [span[0] for span in base[i]]
                near = base[i][max(0, bisect_left(starts, start) - len(KINDS)):bisect_left(starts, end)]
                if all(span[1] <= start for span in near):
                    added[i].append((start, end, kind))
    for own, more in zip(base, added):
        yield own, sorted(own + more, key=_order)


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def personal_data(text: Column, field: ShapeField) -> Column:
    """A struct ``base, spans`` for a text column, both as ``kind:start:end`` joined by commas.

    Places are code points, the end exclusive.  Null and empty texts have no spans.
    """
    @F.pandas_udf("base string, spans string")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for start in range(0, len(texts), 500):
            part = [text or "" for text in texts.iloc[start:start + 500]]
            rows += [(_joined(base), _joined(spans)) for base, spans in found_spans(part, field)]
        return pd.DataFrame(rows, columns=["base", "spans"])
    return of(text)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts of the patterns' finds, and all spans."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    found = docs.select("doc_id", personal_data(F.col("text"), ShapeField()).alias("p"))
    counts = [F.regexp_count("p.base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("p.base", 256).alias("base_sha256"), F.col("p.spans").alias("spans"))
