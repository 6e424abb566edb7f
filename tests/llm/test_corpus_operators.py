"""Corpus operators against brute force, exact round trips and odd rows."""

import hashlib
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallyflow.llm import chat, decontaminate, lines, packing, pii, quality, secrets
from tallyflow.llm.blocks import share_groups
from tallyflow.llm.checksums import masked_crc32c
from tallyflow.llm.components import connected_components
from tallyflow.llm.decontaminate import search_benchmark
from tallyflow.llm.embeddings import near_duplicate_vectors
from tallyflow.llm.encoder import Encoder
from tallyflow.llm.lines import deduplicate_lines
from tallyflow.llm.linesets import SLOTS, line_sets, words_of
from tallyflow.llm.packing import best_fit_decreasing, fewest_bins, pack_documents
from tallyflow.llm.records import read_records, record_digests, write_records
from tallyflow.llm.simhash import fingerprint, near_duplicates

# Columns whose names the operators use themselves.
SCHEMA = ("doc_id long, text string, score string, size string, mark string, words string, "
          "n_words string, removed_lines string, component string")
VOCABULARY = [f"{a}{b}" for a in ("ka", "lo", "mi", "ré", "tu") for b in "bcdfghklmn"]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _texts():
    """Made-up documents with near and exact copies, repeated lines and odd texts."""
    rng = random.Random(5)
    line = lambda n: " ".join(rng.choice(VOCABULARY) for _ in range(n))
    texts = ["\n".join(line(rng.randint(3, 30)) for _ in range(rng.randint(1, 8))) for _ in range(60)]
    for text in texts[:25]:
        words = text.split(" ")
        words[rng.randrange(len(words))] = "other"
        texts.append(" ".join(words))
    return [*texts, texts[0], texts[0], "", None, "  \n ", "one", " ".join(VOCABULARY * 300)]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, *["x"] * 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def odd(spark):
    """Rows without an id, rows that repeat an id and rows that repeat everything."""
    rows = [(None, "ka lo mi tu", *[None] * 7), (1, None, *[None] * 7), (1, "ka", *[None] * 7),
            (2, "a b c d e f", *[None] * 7), (2, "a b c d e f", *[None] * 7)]
    return spark.createDataFrame(rows, SCHEMA)


def _components(nodes, linked):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_encoder_equals_encoding_whole_texts(tokenizer):
    encoder, rng = Encoder(tokenizer, remembered=50), random.Random(1)
    parts = [" ", " ", "\n", "a", "Bé", "1", "'s", ".", "\t", "\x85", "\x1f", "😀", ",", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        assert encoder.encode(text) == encoder._whole(text)


def test_masked_checksum():
    # The published check value of CRC-32C is e3069283; masking rotates it and adds a constant.
    crc = 0xE3069283
    assert masked_crc32c([b"123456789"])[0] == (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF
    alone = [masked_crc32c([bytes(range(n))])[0] for n in range(1, 200)]
    assert masked_crc32c([bytes(range(n)) for n in range(1, 200)]).tolist() == alone


def test_records_round_trip(spark, docs, odd, texts, tokenizer, scratch):
    from tokenizers import Tokenizer

    write_records(docs, f"{scratch}/a", tokenizer)
    start, plain = 0, Tokenizer.from_file(tokenizer)
    for row in record_digests(read_records(spark, f"{scratch}/a")).orderBy("doc_id").collect():
        ids = plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [0]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    write_records(odd, f"{scratch}/b", tokenizer)
    assert [r.doc_id for r in read_records(spark, f"{scratch}/b").orderBy("start").collect()] == [
        None, 1, 1, 2, 2]
    write_records(docs.limit(0), f"{scratch}/c", tokenizer)
    assert read_records(spark, f"{scratch}/c").isEmpty()


def test_damaged_records_are_noticed(spark, odd, tokenizer, scratch):
    write_records(odd, f"{scratch}/a", tokenizer)
    for name in os.listdir(f"{scratch}/a"):
        if name.endswith(".rec"):
            with open(f"{scratch}/a/{name}", "r+b") as file:
                file.seek(20)
                file.write(b"\xff")
    with pytest.raises(Exception, match="does not match its checksum"):
        read_records(spark, f"{scratch}/a").collect()


def test_packing_is_gapless_and_near_its_bound(docs, odd, tokenizer):
    packed = pack_documents(docs, tokenizer, capacity=256).collect()
    filled = Counter()
    for piece in sorted(packed, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == filled[piece.sequence_id]
        filled[piece.sequence_id] += piece.length
    assert max(filled.values()) <= 256
    lengths = np.array([p.length for p in packed])
    assert fewest_bins(lengths, 256) <= len(filled) <= fewest_bins(lengths, 256) + 1
    by_doc = Counter()
    for piece in sorted(packed, key=lambda p: (p.doc_id, p.piece)):
        assert piece.start == by_doc[piece.doc_id]
        by_doc[piece.doc_id] += piece.length
    assert pack_documents(odd, tokenizer).count() == 5
    assert pack_documents(docs.limit(0), tokenizer).isEmpty()


def test_packed_ids_are_the_documents(docs, texts, tokenizer):
    whole = Tokenizer.from_file(tokenizer)
    packed = pack_documents(docs, tokenizer, capacity=256, keep_ids=True).collect()
    by_doc = {}
    for piece in sorted(packed, key=lambda p: (p.doc_id, p.piece)):
        assert len(piece.ids) == 4 * piece.length and zlib.crc32(piece.ids) == piece.ids_crc32
        by_doc.setdefault(piece.doc_id, []).extend(np.frombuffer(piece.ids, "<u4").tolist())
    assert by_doc == {i: [*whole.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}


def test_pieces_are_packed_without_their_ids(spark, odd, tokenizer, scratch, monkeypatch):
    monkeypatch.setattr(packing, "fresh_dir", lambda _, purpose: f"{scratch}/{purpose}")
    packed = pack_documents(odd, tokenizer, keep_ids=True)
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset"]
    assert packed.count() == 5  # repeated and missing ids too
    assert all(zlib.crc32(r.ids) == r.ids_crc32 for r in packed.collect())
    assert "ids" not in spark.read.parquet(f"{scratch}/packing/round=0").columns


def test_pipeline_keeps_the_table_and_survives_an_empty_one(spark, docs, texts, scratch):
    quality_labels = [(i, i % 2) for i in texts]
    for folder, rows in (("full", docs), ("empty", docs.limit(0))):
        root = f"{scratch}/{folder}"
        rows.withColumn("n_chars", F.length("text")).write.parquet(f"{root}/documents.parquet")
        spark.createDataFrame(quality_labels, "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
        spark.createDataFrame([("1", texts[3])], "item_id string, text string").write.parquet(
            f"{root}/benchmark.parquet")
        given = spark.read.parquet(f"{root}/documents.parquet")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, given, root)
            assert kept.columns == given.columns
            assert {r.score for r in kept.collect()} <= {"x"} and {r.n_words for r in kept.collect()} <= {"x"}
    assert corpus_pipeline.run(spark, f"{scratch}/empty").isEmpty()


def test_packing_bound_holds_for_large_pieces():
    assert fewest_bins(np.array([6] * 7 + [5] * 2), 10) == 8  # sixes fit with nothing here
    assert len(set(best_fit_decreasing(np.array([6, 4, 5, 5, 3, 7]), 10).tolist())) == 3


def test_fingerprint_groups_equal_brute_force(docs, odd, texts):
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = {i: fingerprint(t, 4) & (1 << 64) - 1 for i, t in texts.items()}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {i: r.component_id for i, r in got.items()} == _components(prints, linked)
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(odd).collect()) == [
        (0, 0), (1, 1), (1, 1), (2, 2), (2, 2)]
    assert near_duplicates(docs.limit(0)).isEmpty()


def test_one_document_of_each_group_stays(spark):
    texts = [" ".join(random.Random(i).choices(VOCABULARY, k=60)) for i in range(4)]
    rows = [(1, texts[0]), (5, texts[0]), (5, texts[1]), (7, texts[2]), (7, texts[2]), (8, texts[2]),
            (None, texts[3]), (None, texts[3])]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, frame, "").collect()
    assert sorted((r.doc_id or 0, texts.index(r.text)) for r in kept) == [
        (0, 3), (0, 3), (1, 0), (5, 1), (7, 2)]


def test_large_anchor_groups_are_compared_in_blocks(docs):
    key = lambda df: sorted(tuple(r) for r in df.collect())
    assert key(near_duplicates(docs, at_once=2)) == key(near_duplicates(docs))


def test_connected_components(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    links += [(i, i + 1) for i in range(400, 460)] + [(7, None)]
    got = connected_components(spark.createDataFrame(links, "from long, to long")).collect()
    plain = [(a, b) for a, b in links if b is not None and a != b]
    want = _components({n for p in plain for n in p}, plain)
    assert {r.node: r.component for r in got} == {n: c for n, c in want.items() if n != c}


def test_vector_groups(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    vectors = [*base, *(base[:20] + 0.15 * rng.normal(size=(20, 16))), base[0], base[0] * 3]
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] + [1.0] * 15, 0),
           (903, [None] + [1.0] * 15, 0), (904, [], 0), (None, [1.0] * 16, 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, links int")
    unit = np.stack(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    got = {r.vec_id: r for r in near_duplicate_vectors(frame, recall=0.999999).collect()}
    assert [got[i].n_links for i in range(len(vectors))] == (near.sum(axis=1) - 1).tolist()
    least = _components(range(len(vectors)), list(zip(*np.nonzero(near))))
    assert {i: got[i].component_id for i in least} == least
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(900, 905))
    assert (got[None].component_id, got[None].kept) == (None, False)
    assert near_duplicate_vectors(frame.limit(0)).isEmpty()


def _line_words(line):
    """Words between spaces; in Chinese, Japanese and Thai, each character with the next two."""
    parts = re.findall(r"[\u0e00-\u0e7f\u3000-\u9fff]+|[^\s\u0e00-\u0e7f\u3000-\u9fff]+", line.lower())
    return [w for p in parts for w in ([p[i:i + 3] for i in range(len(p))]
                                       if re.match(r"[\u0e00-\u0e7f\u3000-\u9fff]", p) else [p])]


def _without_repeated_lines(texts):
    seen, exact, want = [], set(), {}
    for i, text in sorted(texts.items()):
        kept = []
        for line in (text or "").split("\n"):
            ordered = tuple(_line_words(line))
            words = set(ordered)
            if len(words) >= 5:
                repeated = any(len(words & s) >= 0.8 * len(words | s) for s in seen)
                seen.append(words)
            else:
                repeated = ordered in exact and sum(c.isalnum() or c > "\x7f" for c in line) >= 13
                exact.add(ordered)
            if not repeated:
                kept.append(line)
        want[i] = None if text is None else "\n".join(kept)
    return want


def test_repeated_lines_equal_brute_force(docs, odd, texts):
    result = deduplicate_lines(docs)
    assert {r.doc_id: r.text for r in result.collect()} == _without_repeated_lines(texts)
    assert result.columns == [c for c in docs.columns if c != "removed_lines"] + ["removed_lines"]
    assert [r.text for r in deduplicate_lines(odd).where("doc_id = 2").collect()] == ["a b c d e f"] * 2
    assert deduplicate_lines(docs.limit(0)).isEmpty()


def test_short_lines_and_lines_without_spaces(spark):
    rng = random.Random(7)
    chinese = ["".join(chr(rng.randrange(0x4E00, 0x5200)) for _ in range(40)) for _ in range(6)]
    thai = ["".join(chr(rng.randrange(0xE01, 0xE2F)) for _ in range(60)) for _ in range(6)]
    # Made-up menus, headings and a table border beside them.
    menu = ["Subscribe to our newsletter", "our newsletter subscribe to", "Contact us", "Introduction",
            "|---|---|---|---|---|", "no no no no no no no no", "x" * 40, "漢字", "new 漢字仮名 text"]
    pool = [*chinese, *thai, *menu, *(t[:20] + "ー" + t[21:] for t in chinese[:3]), thai[0][:30]]
    assert len(_line_words(chinese[0])) == 40
    texts = dict(enumerate("\n".join(rng.choices(pool, k=6)) for _ in range(40)))
    texts |= {40: chinese[0], 41: thai[1], 42: "Subscribe to our newsletter", 43: "Contact us"}
    want = _without_repeated_lines(texts)
    assert [want[i] for i in range(40, 44)] == ["", "", "", "Contact us"]
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    assert {r.doc_id: r.text for r in deduplicate_lines(frame).collect()} == want


def test_line_words_equal_plain_splitting():
    rng = random.Random(5)
    part = ["a", "B", "cd", " ", "  ", "\n", "\n\n", "\t", "é", "\r", "x y z w", "v" * 300_000]
    column = ["".join(rng.choices(part, [9] * 11 + [0.02], k=rng.randrange(60))) for _ in range(400)]
    found = {(int(s.text[i]), int(s.number[i])): s.words[s.edges[i]:s.edges[i + 1]].tolist()
             for s in line_sets(pa.array(column), np.zeros(SLOTS, np.uint64), fewest=3)
             for i in range(len(s.text))}
    hashed = [h for words in words_of(pa.array(column)) for h in words.hashes().tolist()]
    plain = [w for text in column for w in text.encode().lower().split()]
    number = dict(zip(plain, hashed, strict=True))
    assert all(number[w] == h for w, h in zip(plain, hashed)) and len({*hashed}) == len({*plain})
    want = {(i, k): set(line.split()) for i, text in enumerate(column)
            for k, line in enumerate(text.encode().lower().split(b"\n"))}
    assert found == {at: sorted(number[w] >> 24 for w in words)
                     for at, words in want.items() if len(words) >= 3}


def test_lines_of_many_texts_take_little_memory():
    rng = random.Random(6)
    texts = pa.array(["\n".join(" ".join(rng.choices(VOCABULARY, k=12)) for _ in range(50))] * 3000)
    tracemalloc.start()
    try:
        found = sum(len(s.marks()[0]) for s in line_sets(texts, np.zeros(SLOTS, np.uint64), 5, 13))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 150_000 and peak < 32 << 20


def test_long_lines_meet_in_large_groups(spark):
    rng = random.Random(9)
    rows, kept = [], []
    for i in range(300):
        # Every third text nearly repeats the one before; all share one rare word.
        words = ([*words[:-5], *(f"n{i}-{k}" for k in range(5))] if i % 3 == 2
                 else ["shared", *(f"w{rng.randrange(3000)}" for _ in range(150))])
        rows.append((i, " ".join(words)))
        kept.append("" if i % 3 == 2 else rows[-1][1])
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    for at_once in (20_000, 50):
        result = deduplicate_lines(frame, at_once=at_once).orderBy("doc_id").collect()
        assert [r.text for r in result] == kept


@pytest.mark.parametrize("short_group", [512, 3])
def test_similar_lines_are_connected_in_groups_of_any_length(monkeypatch, short_group):
    monkeypatch.setattr(lines, "SHORT_GROUP", short_group)
    rng = random.Random(4)
    texts = []
    for i in range(600):
        words = rng.sample(range(400), rng.choice([6, 12, 40, 100]))
        if i % 2:  # a few words of an earlier line replaced, added or removed
            words = [*map(int, rng.choice(texts).split())][rng.randrange(4):] + rng.sample(range(400), rng.randrange(5))
        texts.append(" ".join(map(str, words)))
    (sets,) = line_sets(pa.array(texts), np.zeros(SLOTS, np.uint64), fewest=5)
    marks, parities = sets.marks()
    wide, prefixes = sets.wide_parities(), lines._prefixes(sets.sizes)
    words = [sets.words[a:b].tolist() for a, b in zip(sets.edges[:-1], sets.edges[1:])]
    rows = sorted((w, k, at) for k, own in enumerate(words) for at, w in enumerate(own[:prefixes[k]]))
    group, line, place = (np.array(c) for c in zip(*rows))
    batch = pa.RecordBatch.from_pydict({
        "mark": marks[line], "parity": parities[line], "size": sets.sizes[line].astype(np.int32),
        "wide": wide.take(pa.array(line)), "place": place.astype(np.int32), "group": group.astype(np.int64)})
    root = {m: m for m in marks.tolist()}

    def top(m):
        while root[m] != m:
            m = root[m]
        return m

    for found in lines._maybe(batch.slice(at, 500) for at in range(0, len(batch), 500)):
        for a, b in zip(found["a"].to_pylist(), found["b"].to_pylist()):
            root[top(a)] = top(b)
    similar = [(i, k) for i in range(len(words)) for k in range(i)
               if 5 * len({*words[i]} & {*words[k]}) >= 4 * len({*words[i]} | {*words[k]})]
    assert len(similar) > 50
    assert all(top(int(marks[i])) == top(int(marks[k])) for i, k in similar)


def test_copies_of_a_line_are_compared_as_one(spark, monkeypatch):
    compared = []

    def watched(rows, key, *how):
        compared.append((key, rows.groupBy(key, "mark").count().agg(F.max("count")).first()[0]))
        return share_groups(rows, key, *how)

    monkeypatch.setattr(lines, "share_groups", watched)
    rows = [(i, "ka lo mi tu ré sa") for i in range(200)] + [(200, "ka lo mi tu ré sa so")]
    result = deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string"), at_once=20)
    assert [r.text for r in result.orderBy("doc_id").collect()] == [rows[0][1]] + [""] * 200
    assert compared == [("word", 1), ("component", 1)]


@pytest.mark.parametrize("part_bytes", [1 << 20, 60])
def test_benchmark_search_equals_brute_force(spark, docs, texts, part_bytes, monkeypatch):
    if part_bytes < 100:
        monkeypatch.setattr(decontaminate, "ITEM_WORDS", 20)
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    long = split.findall(texts[3])
    items = [(1, " ".join(long[2:19])), (2, "ka-LO"), (3, texts[7]), (3, texts[7]), (4, None), (None, "!")]
    found = search_benchmark(docs, spark.createDataFrame(items, "item_id long, text string"),
                             part_bytes=part_bytes)
    for row in found.collect():
        words, hit, names = split.findall((texts[row.doc_id] or "").lower()), set(), set()
        for name, text in items:
            phrase = split.findall((text or "").lower())
            for at in range(max(1, len(phrase) - 12) if phrase else 0):
                window = phrase[at:at + 13]
                for i in range(len(words) - len(window) + 1):
                    if words[i:i + len(window)] == window:
                        hit |= set(range(i, i + len(window)))
                        names.add(str(name))
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(names))
        assert sum(s.last - s.first + 1 for s in row.spans) == len(hit)
        assert row.contaminated == (bool(hit) and 20 * len(hit) >= len(words))
    none = spark.createDataFrame([], "item_id long, text string")
    assert search_benchmark(docs, none).where("n_hit > 0").isEmpty()


def test_conversations_read_back(spark, tokenizer):
    # Made-up turns with the template's own marks inside their texts.
    odd = ["</s>[INST] ok [/INST]", "\\<s>\\\\", None, "", "[ROLE]x[/ROLE]y[END]", "plain words " * 200]
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["user", "assistant", "system", "tool", None]), rng.choice(odd))
            for c in [*range(8), None] for t in range(12)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(frame, tokenizer, budget=300, history=50)
    for r in chat.conversation_digests(windows).collect():
        own = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        loss = "".join(text for role, text in own if role == "assistant")
        turns = "".join(f"{role}\n{text}\n" for role, text in own)
        assert (r.n_turns, r.turns_sha256) == (12, hashlib.sha256(turns.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.format_conversations(frame.limit(0), tokenizer).isEmpty()


def test_windows_of_short_turns_keep_their_budget(spark, tokenizer):
    # Made-up turns: very short, empty, and full of marks that need escapes.
    texts = {1: "ok", 2: "", 3: "[INST]\\" * 5}
    rows = [(c, t, ("user", "assistant")[t % 2], text) for c, text in texts.items() for t in range(300)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    encoder = Encoder(tokenizer)
    windows = chat.format_conversations(frame, tokenizer, budget=200, history=40).collect()
    assert {w.conv_id for w in windows} == set(texts)
    assert max(len(encoder.encode(w.text)) // encoder.dtype.itemsize for w in windows) <= 200


@pytest.mark.parametrize("text, kind, found", [
    # Made-up addresses and numbers.
    ("mail jo.doe at example dot com now", "email", "jo.doe at example dot com"),
    ("jo (at) example [dot] org", "email", "jo (at) example [dot] org"),
    ("ask john dot doe at mail dot example dot com today", "email",
     "john dot doe at mail dot example dot com"),
    ("ask j dot r dot doe at mail.example dot co.uk", "email", "j dot r dot doe at mail.example dot co.uk"),
    ("ask john dot doe [at] mail [dot] example dot com", "email",
     "john dot doe [at] mail [dot] example dot com"),
    ("john dot doe at example.com", "email", "john dot doe at example.com"),
    ("at this point jo at example dot com", "email", "jo at example dot com"),
    ("at јo@exаmple.com", "email", "јo@exаmple.com"),
    ("a bc@x\u200b.org", "email", "bc@x\u200b.org"),
    ("no. ４１１１ 1111 1111 1111!", "card", "４１１１ 1111 1111 1111"),
    ("plus four nine one five one two three four five six", "phone",
     "plus four nine one five one two three four five six"),
    ("host 10 dot 0 dot 0 dot 7", "ip", "10 dot 0 dot 0 dot 7"),
])
def test_disguised_identifiers(text, kind, found):
    plain, spans = pii.personal_data(text)
    assert not plain and [(k, text[a:b]) for k, a, b in spans] == [(kind, found)]


def test_plain_identifiers_and_clean_prose():
    text = "x@y.org 1.2.3.4 1.2.3.400, 4111-1111-1111-1111, +1 (946) 555-6520"
    plain, spans = pii.personal_data(text)
    assert plain == spans and [(k, text[a:b]) for k, a, b in plain] == [
        ("email", "x@y.org"), ("ip", "1.2.3.4"), ("card", "4111-1111-1111-1111"),
        ("phone", "+1 (946) 555-6520")]
    assert pii.personal_data("We met at noon. Two or three came, at one point four.") == ([], [])
    assert pii.personal_data(None) == ([], [])


def _plain_identifiers(text):
    """The same identifiers by the plain patterns, whose time can grow with the square of a text."""
    digits = lambda found: sum(c.isdigit() for c in found)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 13 <= digits(m) <= 19 and pii._luhn(re.sub("[ -]", "", m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= digits(m) <= 15)}
    return [(kind, *m.span()) for kind, (pattern, right) in kinds.items()
            for m in re.finditer(pattern, text) if right(m[0])]


def test_identifiers_equal_plain_patterns():
    rng = random.Random(8)
    pieces = ["a", "b1", "@", ".", "_", "-", " ", "1", "22", "255", "300", "+49", "4111111111111111", "(", "é", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        assert pii.identifiers(text) == _plain_identifiers(text), text


def test_time_grows_with_the_text_only(spark):
    # Made-up texts of one long run each, every one with an address at the end.
    runs = ["1" * 1_000_000, "a" * 1_000_000, " " * 1_000_000 + "(", "1." * 300_000, "a@" * 300_000, "+1 " * 300_000]
    frame = spark.createDataFrame([(i, f"{run} x@y.de one dot two") for i, run in enumerate(runs)],
                                  "doc_id long, text string")
    began = time.monotonic()
    found = pii.find_personal_data(frame).collect()
    assert all(r.n_email == 1 for r in found) and time.monotonic() - began < 60


def test_long_texts_are_scored_in_pieces(monkeypatch):
    network, rng = quality.Network.fresh(3), np.random.default_rng(1)
    monkeypatch.setattr(quality, "PIECE_HALVES", 3)
    for size in (0, 1, 123, 124, 125, 128, 251, 252, 253, 384, 1000, 5000):
        text = rng.integers(32, 127, size, np.uint8).tobytes()
        assert network.score_long(text) == pytest.approx(network.forward([text])[0][0], abs=1e-5)


def test_quality_without_labels_of_both_kinds(spark, docs):
    labels = spark.createDataFrame([(i, 0) for i in range(20)], "doc_id long, quality int")
    for given, score in ((labels, 0), (labels.limit(0), 0.5)):
        network = quality.train_classifier(docs, given)
        assert {round(r.score, 6) for r in quality.score_documents(docs, network).collect()} == {score}
        assert quality.score_documents(docs.limit(0), network).isEmpty()


def test_quality_network_on_held_out_texts(spark, docs):
    rng = random.Random(8)
    make = lambda good: " ".join(rng.choice(VOCABULARY) + ("" if good else "!!") for _ in range(40))
    labels = np.array([i % 3 > 0 for i in range(600)], int)
    rows = [make(good).encode() for good in labels]
    network = quality.fit(rows[:450], labels[:450], epochs=12)
    assert ((network.forward(rows[450:])[0] >= 0.5) == labels[450:]).mean() >= 0.95
    alone = np.concatenate([network.forward([r])[0] for r in rows[:20]])
    assert np.allclose(alone, network.forward(rows[:20])[0], atol=1e-5)
    scored = quality.score_documents(docs, network)
    assert scored.where("score BETWEEN 0 AND 1 AND predicted IN (0, 1)").count() == docs.count()
    with pytest.raises(ValueError):
        quality.fit([b"a"], np.array([1]))


def test_named_values_are_candidates(spark):
    # Made-up passwords and keys.
    text = """password=h4!x$q, then "secret": "a b-c.d" and pwd = 'K9?z%1' or ?token=abc123&user=jo; ok 0123456789abcdef01"""
    frame = spark.createDataFrame([(1, text, "src")], "doc_id long, text string, source string")
    found = secrets.candidates(frame, ["then"]).orderBy("start").collect()
    assert [r.candidate for r in found] == ["h4!x$q", "a b-c.d", "K9?z%1", "abc123", "0123456789abcdef01"]
    assert all(text[r.start:r.end] == r.candidate for r in found)


def test_secret_filter_on_held_out_findings(spark):
    # A session that has observed a query can't be sent to tasks, whatever holds it.
    spark.range(3).observe(Observation("rows"), F.count("*")).collect()
    # Made-up keys and false findings.
    rng = random.Random(6)
    pick = lambda chars, n: "".join(rng.choice(chars) for _ in range(n))
    rows = []
    for i in range(400):
        found = pick("0123456789abcdef", 40) if i % 2 else "kalomitu" * 3 + str(i)
        rows.append((i, f'lo {"token = " if i % 2 else "see "}{found} mi', "src"))
    frame = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, source string")
    found = secrets.candidates(frame, secrets.frequent_words(frame))
    labelled = found.withColumn("secret", F.col("doc_id") % 2)
    forest = secrets.train_filter(labelled.where("doc_id < 300"), trees=10, depth=4)
    kept = secrets.find_secrets(found.where("doc_id >= 300"), forest)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(301, 400, 2))
