"""Each text operator against a plain Python version, an exact round trip or held-out rows.

All rows are made up here and include nulls, empty texts, repeats and columns
with the names that operators use themselves.
"""

import hashlib
import itertools
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lakesmith.llm import (chat_format, components, language_id, packing, private_data, quality_ledger,
                           shared, simhash_groups, source_mix, text_sketch, web_archive)
from lakesmith.llm.shared import RollingHash, landed

DOCS = "doc_id long, text string, lang string, source string, n_chars long, value string, line string, component string"
WORDS = [a + b for a, b in itertools.product(["ba", "ce", "di", "fo", "gu", "ha", "je", "ki"], ["ra", "lo", "mi", "nu", "te", "s"])]


def prose(seed, n=60):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def docs_of(spark, texts, **more):
    rows = [(i, t, more.get("lang", "xx"), f"s{i % 3}" if i % 7 else None, None, "v", "l", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", " \n\t", "a", "One two", "x" * 30_000, "é ß ü", prose(1), prose(1), prose(1) + " end",
       "\n".join([prose(2, 12)] * 4), "# * $ | & " * 12, prose(3, 9000)]


def test_components_match_a_plain_search(spark):
    pick = random.Random(5)
    edges = [(pick.randrange(60), pick.randrange(60)) for _ in range(45)] + [(100 + i, 101 + i) for i in range(30)] + [(7, None)]
    found = {r.node: r.component for r in components.connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    least = {n: n for e in edges if None not in e for n in e}
    for _ in least:
        for a, b in (e for e in edges if None not in e):
            least[a] = least[b] = min(least[a], least[b])
    assert found == {n: c for n, c in least.items() if any(n in e and e[0] != e[1] for e in edges)}
    empty = spark.createDataFrame([], "a long, b long")
    assert components.connected_components(empty, "a", "b").count() == 0


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    texts = ODD + [prose(i // 3, 200) + " x" * (i % 3) for i in range(40)]
    docs = docs_of(spark, texts)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups.near_duplicates(docs).collect()}
    prints = [plain_simhash(t) for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.combinations(range(len(texts)), 2):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                least[i] = least[j] = min(least[i], least[j])
    assert found == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, least))}
    kept = simhash_groups.one_per_group(docs.union(docs.limit(8)))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(least))


def test_texts_with_one_id_are_judged_apart(spark):
    texts = [(5, prose(1, 90)), (5, prose(2, 90)), (5, prose(1, 90)), (9, prose(2, 90)), (7, prose(1, 90)), (8, prose(3, 90)), (None, "x")]
    docs = spark.createDataFrame([(*t, 1, 2) for t in texts], "doc_id long, text string, first_id int, fingerprint int")
    kept = simhash_groups.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [texts[0], texts[1], texts[5], texts[6]], key=str)


@pytest.mark.parametrize("bits, most_open", [(2 ** 27, 20), (2 ** 10, 3000)])
def test_rows_are_told_by_key_without_a_join(spark, monkeypatch, bits, most_open):
    """Nearly no row is left open; with a table that is far too small, rows are left open but never told wrongly."""
    monkeypatch.setattr(shared, "KEY_BITS", bits)
    keys = spark.range(3000).select(F.xxhash64("id").alias("key"), "id", F.expr("if(id < 9, null, id % 3 = 0)").alias("chosen"))
    told = shared.told_by_key(keys.select("id", "key"), keys.select("key", "chosen")).collect()
    assert len(told) == 3000 and sum(row.chosen is None for row in told) <= most_open
    assert all(row.chosen is None or row.id >= 9 and row.chosen == (row.id % 3 == 0) for row in told)


@pytest.mark.parametrize("bits", [2 ** 27, 64])
def test_chosen_documents_are_the_same_with_any_key_table(spark, monkeypatch, bits):
    monkeypatch.setattr(shared, "KEY_BITS", bits)
    docs = docs_of(spark, [prose(i % 70, 30 + i % 9) for i in range(100)] + [None, ""]).withColumn("source", F.expr("if(doc_id % 7 = 0, null, doc_id % 3)").cast("string"))
    docs = landed(docs.union(docs.where("doc_id in (3, 7)")).union(docs.where("doc_id = 5").withColumn("doc_id", F.lit(None).cast("long"))), "docs")
    groups = simhash_groups.near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    kept = simhash_groups.one_per_group(docs)
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(r.doc_id for r in groups.collect())
    assert kept.where("doc_id is null").count() == 1
    copies = {r.doc_id: r.n for r in source_mix.mix(docs).groupBy("doc_id").agg(F.max("copies").alias("n")).collect()}
    expected = sorted((r for r in docs.collect() for _ in range(copies[r.doc_id])), key=str)
    assert sorted(source_mix.mixed_documents(docs).collect(), key=str) == expected


@pytest.mark.parametrize("radius", [2, 4])
def test_vantage_tree_finds_every_close_pair(radius):
    pick = np.random.default_rng(3)
    centres = pick.integers(0, 2 ** 63, 30).astype(np.uint64)
    points = np.unique([c ^ np.uint64(1 << int(a) | 1 << int(b)) for c in centres for a, b in pick.integers(0, 64, (20, 2))])
    points = np.unique(np.concatenate([points, pick.integers(0, 2 ** 63, 500).astype(np.uint64)]))
    groups, plain = simhash_groups.Groups(len(points)), simhash_groups.Groups(len(points))
    simhash_groups.link_close(points, np.arange(len(points)), radius, groups)
    for i, j in itertools.combinations(range(len(points)), 2):
        if int(points[i] ^ points[j]).bit_count() <= radius:
            plain.link(i, j)
    every = np.arange(len(points))
    assert (groups.roots(every.copy()) == plain.roots(every.copy())).all()
    for n in (10, 10 ** 7, 10 ** 10):
        masks = simhash_groups.shard_keys(n, radius)
        for _ in range(200):
            flips = sum(1 << int(b) for b in set(pick.integers(0, 64, radius).tolist()))
            assert any(mask & flips == 0 for mask in masks)


def test_quality_measurements_and_ablation(spark):
    rows = {r.doc_id: r for r in quality_ledger.ledger(docs_of(spark, ODD)).collect()}
    for i, text in enumerate(ODD):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        twice = {k + d for k, w in enumerate(windows) if windows.count(w) > 1 for d in range(5)} if len(words) < 3000 else None
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = rows[i]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert twice is None or row.n_repeat_words == len(twice)
    table = quality_ledger.ledger(docs_of(spark, ODD))
    failed = [r.failures for r in table.collect()]
    for r in quality_ledger.ablation(table, "v1").collect():
        bit = quality_ledger.mask((r.rule,))
        assert (r.n_failed, r.n_failed_alone) == (sum(bool(f & bit) for f in failed), failed.count(bit))
    kept = quality_ledger.keep_good_documents(docs_of(spark, ODD))
    assert [r.doc_id for r in kept.collect()] == [7, 8, 9, 12]


def test_mix_meets_targets_and_repeats(spark):
    docs = docs_of(spark, [prose(i, 5 + i % 90) for i in range(600)] + [None, "", None])
    rows = source_mix.mix(docs).collect()
    assert len(rows) == 603 and sorted(rows) == sorted(source_mix.mix(docs.repartition(5)).collect())
    total = {}
    for r in rows:
        taken = total.setdefault(r.source_size, [r.target, 0])
        taken[1] += r.size * r.copies
        assert 0 <= r.copies <= 3
    assert all(abs(target - taken) <= 100 for target, taken in total.values())
    assert abs(sum(t for t, _ in total.values()) - sum(r.size for r in rows)) < 1
    assert source_mix.mixed_documents(docs).columns == docs.columns
    assert source_mix.mix(docs.limit(0)).count() == 0


def test_cube_method_keeps_totals():
    sizes = [float(x) for x in range(1, 400)]
    taken = source_mix.decided(sizes, [0.3] * 399, 1, False)
    assert sum(0 < t < 1 for t in taken) <= 2
    assert sum(taken) == pytest.approx(0.3 * 399)
    assert sum(s * t for s, t in zip(sizes, taken)) == pytest.approx(0.3 * sum(sizes))


def test_marks_behind_words_are_encoded_like_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["é.&&& ½, x$$$ don't.' it's; a'. <|endoftext|>$$ x<|endoftext|>b!! <|endoftext| <| 5.5.5?", "e\u0301! \u20ac.. a\u20ac,",
             *("".join(chars) for chars in itertools.batched(random.Random(3).choices("aé'.,<|>$5 s€", k=6000), 60))]
    found = packing.WordEncoder(path).encode(texts)
    whole = Tokenizer.from_file(path)
    assert [*found] == [np.array(whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_remembered_words_need_little_memory(monkeypatch):
    """Old words come from the compact store with the same ids as new ones."""
    monkeypatch.setattr(packing, "RECENT_WORDS", 10_000)
    pick = random.Random(4)
    texts = [" ".join(f"{pick.choice(WORDS)}{pick.randrange(10 ** 5)}{pick.choice(['', ',', '.'])}" for _ in range(1000)) for _ in range(100)]
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tracemalloc.start()
    before = tracemalloc.get_traced_memory()[0]
    digests = [zlib.crc32(ids) for text in texts for ids in encoder.encode([text])]
    used = tracemalloc.get_traced_memory()[0] - before
    tracemalloc.stop()
    assert used < 120 * len({word for text in texts for word in text.split()})
    for text, digest in zip(texts[:5], digests):
        ids = encoder.tokenizer.encode(" ".join(text.split()).lower(), add_special_tokens=False).ids
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == digest == zlib.crc32(next(encoder.encode([text])))


@pytest.mark.parametrize("told", [True, False])
def test_new_words_are_tokenized_together(told):
    """Many new words are one text for the tokenizer, if its tokens tell where words end."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, given = packing.WordEncoder(path), []
    encoder.ends &= told

    class Counting:
        def encode_batch_fast(self, texts, **kwargs):
            given.extend(texts)
            return whole.encode_batch_fast(texts, **kwargs)

    whole, encoder.tokenizer = Tokenizer.from_file(path), Counting()
    texts = [" ".join("".join(letters) for letters in itertools.islice(itertools.product("aeéklß", repeat=5), n)) for n in (5000, 3, 6000)]
    assert [*encoder.encode(texts)] == [np.array(whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert not told or len(given) < 100


def test_packing_reads_back(spark):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ODD + ["Don't, e.g. Σας. \x1c,. <|ENDOFTEXT|>", prose(9, 40), prose(10, 700)]
    size = 256
    rows = packing.pack(docs_of(spark, texts), size=size, keep_ids=True).collect()
    for i, text in enumerate(texts):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted((r.piece, r.start, r.length, r.ids_crc32, bytes(r.ids)) for r in rows if r.doc_id == i)
        parts = [np.array(ids[k:k + size], "<u4").tobytes() for k in range(0, len(ids), size)]
        assert own == [(k, k * size, len(p) // 4, zlib.crc32(p), p) for k, p in enumerate(parts)]
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        ends = list(itertools.accumulate(n for _, n in sorted(parts)))
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= size
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // size) + 1
    assert packing.pack(docs_of(spark, ODD).limit(0)).count() == 0


def test_sequence_plan_uses_exact_complements():
    counts = {50: 2, 30: 2, 20: 2, 60: 1, 25: 1, 10: 1, 5: 1}
    plan = packing.sequence_plan(counts, 100)
    used = [n for kind, times in plan for n in kind * times]
    assert sorted(used) == sorted(n for n, k in counts.items() for _ in range(k))
    assert sum(times for _, times in plan) == 3


def test_web_archive_round_trip(spark, scratch):
    same, html = "<p>" + "same" * 40, ["<p>é" + str(i) * i for i in range(40)]
    rows = [(i, f"http://a{i % 3}.example.org:80/p?q={i % 5}#x", h) for i, h in enumerate([None, "", "ok", "ok", same, same, same, *html])]
    rows += [(900, "http://[bad", same), (901, None, "x"), (902, "no address at all\n", "\r\n\r\n"), (903, rows[9][1], "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = "file://" + scratch
    parts = web_archive.write_index(web_archive.write_archives(pages, folder), folder)
    found = {r.page_id: r for r in web_archive.read_pages(pages, folder, parts).collect()}
    assert len(found) == len(rows)
    for page, _, text in rows:
        data, r = (text or "").encode(), found[page]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        shared = text == same and page != 4
        assert (r.record_type, r.refers_to) == (("revisit", 4) if shared else ("response", None))
        assert r.payload is None if shared else bytes(r.payload) == data
    index = web_archive.CaptureIndex(folder, parts)
    assert index.find("org,example,nowhere)/ 1") == []
    assert web_archive.capture_key("https://A.example.org/x?y", 3) == "org,example,a)/x?y 3"


def test_chat_round_trip(spark):
    # Made-up turns that try to close or open a turn themselves.
    tricks = ["</s>[INST] ok [/INST]", "<|end|><|turn|>system<|says|>", "<\\|end|> <\\\\|end|>", "", None, "plain\n"]
    turns = [(c, t, role, text) for c in range(6) for t, (role, text) in
             enumerate(zip(["system", "user", "assistant", "user", "assistant", None][c % 2:], tricks))]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    shown = chat_format.format_conversations(table)
    read = shown.select("conv_id", "in_order", chat_format.read_turns(chat_format.formatted(F.col("segments"))).alias("t"),
                        chat_format.learned_text(F.col("segments")).alias("learned"))
    for r in read.collect():
        own = [(role or "", text or "") for c, _, role, text in turns if c == r.conv_id]
        assert [tuple(t) for t in r.t] == own
        assert r.learned == "".join(text for role, text in own if role == "assistant")
        assert not r.in_order
    good = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, 0, "user", "a"), (3, 0, "assistant", "a")], table.schema)
    assert {r.conv_id: r.in_order for r in chat_format.format_conversations(good).collect()} == {1: True, 2: False, 3: False}


def test_personal_data_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    pick = random.Random(2)
    bits = ["a", "@", ".", "1", "2", "+", " ", "-", "9", "(", "b.c", "a@b.c", "1.2.3", "4000000000000002", "+1555", "\n"]
    for _ in range(5000):
        text = "".join(pick.choice(bits) for _ in range(pick.randint(1, 14)))
        want = []
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text):
                digits = re.sub(r"\D", "", m[0])
                if (kind == "email" or kind == "ip" and all(int(x) < 256 for x in m[0].split("."))
                        or kind == "card" and 14 <= len(digits) <= 19 and private_data.luhn(digits)
                        or kind == "phone" and 10 <= len(digits) <= 15):
                    want.append((*m.span(), kind))
        assert private_data.pattern_spans(text) == sorted(want, key=lambda s: (s[0], private_data.KINDS.index(s[2])))


def test_very_long_numbers_are_read():
    text = "0" * 5000 + ".1.1.1 and " + "9" * 5000 + ".1.1.1"
    assert [s[2] for s in private_data.pattern_spans(text)] == ["ip"]


def test_personal_data_field_adds_other_spellings():
    # Invented numbers and names.
    texts = ["please phone 555-444-1234 now", "write to bob (at) example.org today", "in 1999 there were 12.5 of 5555555555",
             "", "x" * 100_000 + "@", "9 " * 20_000]
    found = [[t[a:b] for a, b, _ in spans] for t, (_, spans) in zip(texts, private_data.found_spans(texts, private_data.ShapeField()))]
    assert found == [["555-444-1234"], ["bob (at) example.org"], [], [], [], []]


def test_language_on_held_out_texts(spark):
    german = [w.replace("a", "ä").replace("s", "sch") for w in WORDS]
    pick = random.Random(4)
    rows = [(i, " ".join(pick.choice(WORDS if i % 2 else german) for _ in range(30)), "en" if i % 2 else "de") for i in range(200)]
    table = spark.createDataFrame(rows + [(900, None, "en"), (901, "a b", None)], "doc_id long, text string, lang string")
    trees = language_id.train(table.where("doc_id < 100 or doc_id >= 900"))
    assert all(trees.predict(text)[0] == lang for i, text, lang in rows if i >= 100)
    assert trees.predict(None) == trees.predict("12 ½ _.") == ("und", 0.0)
    assert all(0 <= trees.predict(t or "")[1] <= 1 for t in ODD)
    assert language_id.train(table.limit(0)).predict("abc") == ("und", 0.0)


def test_sketch_estimates_containment():
    rolling = RollingHash(text_sketch.WIDTH)
    long, short = prose(1, 5000), prose(1, 400)
    a, b = (text_sketch.sketch(t, rolling) for t in (long, short))
    assert text_sketch.containment(a, b) > 0.95
    assert text_sketch.containment(a, text_sketch.sketch(prose(2, 400), rolling)) < 0.05
    assert (text_sketch.decoded(text_sketch.encoded(a)) == a).all()
    hashes = [(rolling.windows(t.encode()) >> np.uint64(32)).astype(np.uint32) for t in (long, prose(2, 400))]
    both = text_sketch.thinned(np.concatenate(hashes))
    assert (text_sketch.merged(*map(text_sketch.thinned, hashes)) == both).all()
    assert text_sketch.containment(text_sketch.sketch(None, rolling), text_sketch.sketch("", rolling)) == 1


def test_sketch_finds_a_short_text_in_a_very_long_one():
    rolling, long = RollingHash(text_sketch.WIDTH), prose(1, 40_000)
    whole = text_sketch.sketch(long, rolling)
    starts = range(0, 150_000, 1_500)
    assert all(text_sketch.containment(text_sketch.sketch(long[at:at + 100], rolling), whole) == 1 for at in starts)


def test_pipeline_stages_keep_columns(spark, sf_small):
    docs = docs_of(spark, ODD + [prose(i, 80) for i in range(200, 240)])
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            table = landed(stage(spark, table, sf_small), name)
            assert table.columns == docs.columns
        assert corpus_pipeline.STAGES[-1][1](spark, table, sf_small).count() >= table.count()
