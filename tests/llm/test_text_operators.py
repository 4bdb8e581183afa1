"""Text operators against brute-force statements of their results, on made-up rows and the sample documents."""
import hashlib
import os
import tracemalloc
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from wardwatch.llm import bpe, line_dedup, ngram_lm, queries, simhash, toxicity
from wardwatch.llm.frames import save


@pytest.fixture(scope="module")
def sf01(sf001):
    return os.path.join(os.path.dirname(sf001), "sf0.1")


SCHEMA = "doc_id long, text string, fingerprint string, lines int"
LINE = "This made-up line is long enough to count as repeated"


def rows_of(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def docs_of(spark, texts):
    """Rows with columns whose names clash with results."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA)


def words(text):
    return (text or "").encode().lower().split()


def brute_fingerprint(text, n=4):
    own = words(text)
    if not own:
        return 0
    shingles = [b" ".join(own[i:i + n]) for i in range(max(1, len(own) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, bits=4):
    """Smallest id reachable over links of at most ``bits`` bits, all pairs compared."""
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    group = list(range(len(ids)))
    for i in range(len(ids)):
        stack = [i] if group[i] == i else []
        while stack:
            x = stack.pop()
            for y in np.flatnonzero(np.bitwise_count(values ^ values[x]) <= bits).tolist():
                if group[y] > i:
                    group[y] = i
                    stack.append(y)
    return {ids[i]: ids[g] for i, g in enumerate(group)}


def test_anchors_bring_every_close_pair_together():
    rng = np.random.default_rng(1)
    for _ in range(300):
        a = int(rng.integers(0, 1 << 63)) << 1 | int(rng.integers(0, 2))
        b = a
        for bit in rng.choice(64, rng.integers(0, 5), replace=False):
            b ^= 1 << int(bit)
        keys = [set(simhash.at_anchors(np.array([x], np.uint64), 4)[0].tolist()) for x in (a, b)]
        assert keys[0] & keys[1]


def test_near_duplicates_match_all_pairs(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = rows_of(queries.near_duplicate_documents(spark, sf001))
    want = {r.doc_id: brute_fingerprint(r.text) for r in docs.collect()}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{v:016x}" for i, v in want.items()}
    groups = brute_groups(want)
    assert {i: r.component_id for i, r in got.items()} == groups
    assert len(set(groups.values())) < len(groups)


def test_fingerprint_groups_with_chains_and_clusters(spark):
    rng = np.random.default_rng(5)
    centre = int(rng.integers(0, 1 << 62))
    cluster = {centre ^ sum(1 << int(b) for b in rng.choice(60, 3, replace=False)) for _ in range(300)}
    chain = [(1 << 4 * k) - 1 for k in range(16)]
    prints = dict(enumerate([*sorted(cluster), *chain]))
    frame = spark.createDataFrame([(v,) for v in prints.values()], "fingerprint long")
    labels = {r.node: r.component for r in simhash.connected_components(simhash.link_fingerprints(frame)).collect()}
    want = brute_groups(prints)
    by_want, by_got = defaultdict(set), defaultdict(set)
    for i, value in prints.items():
        by_want[want[i]].add(value)
        by_got[labels.get(value, value)].add(value)
    assert sorted(map(sorted, by_want.values())) == sorted(map(sorted, by_got.values()))


def test_near_duplicates_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(400))
    docs = docs_of(spark, [(5, base), (3, base), (3, base), (9, None), (8, ""), (7, " \t"), (None, base), (4, "one two")])
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(5, 3), (3, 3), (3, 3), (9, 7), (8, 7), (7, 7), (None, 3), (4, 4)], key=str)
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [3, 4, 7, None]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_are_judged_each(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(300)) for x in "abcd")
    docs = docs_of(spark, [(1, a), (2, a), (2, b), (6, c), (6, d), (6, d), (7, d)])
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, a), (2, b), (6, c), (6, d)]


def brute_lines(docs, min_docs=5, min_chars=40):
    """Kept text and number of dropped lines of each (id, text)."""
    holders = defaultdict(set)
    key_of = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\r\x0b\x0c"))
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders[key_of(line)].add(i)
    out = []
    for i, text in docs:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key_of(x)) < min_chars or len(holders[key_of(x)] - {None}) < min_docs
                or max(holders[key_of(x)] - {None}) == i]
        out.append((i, len(lines), len(lines) - len(stay), "\n".join(stay)))
    return sorted(out, key=str)


@pytest.mark.parametrize("index_bytes", [64 << 20, 24])
def test_repeated_lines_match_brute_force(spark, index_bytes):
    other = "ÄÖÜ and other letters of two bytes each: öäü"
    texts = [(i, f"{LINE}\nown {i}\n  {LINE.upper()}\t\n{other if i % 2 else 'short'}") for i in range(12)]
    texts += [(11, LINE), (None, LINE), (20, None), (21, ""), (22, LINE), (30, "é" * 39), (31, "x\n" * 3000)]
    texts += [(i, "é" * 40) for i in range(40, 45)]
    got = line_dedup.drop_repeated_lines(docs_of(spark, texts), index_bytes=index_bytes)
    found = sorted(((r.doc_id, r.deduplicated.n_lines, r.deduplicated.n_dropped, r.deduplicated.text.decode())
                    for r in got.collect()), key=str)
    assert found == brute_lines(texts)
    assert sum(r[2] for r in found) > 20


def test_rounds_of_line_dedup_write_no_texts(spark, monkeypatch):
    # Made-up lines, three of them in every document; some documents are repeated or lack an id.
    shared = [f"{LINE} number {n}" for n in range(3)]
    texts = [(i, "\n".join([f"own text {i}", *shared, "short", shared[0]])) for i in (1, 2, 3, 4, 5, 5, 6, None, None)] + [(7, None)]
    docs = docs_of(spark, texts).withColumn("high", F.lit("x")).withColumn("lines", F.lit(2))
    written = []
    monkeypatch.setattr(line_dedup, "save", lambda df, job: (written.append((job, df.columns)), save(df, job))[1])
    got = line_dedup.drop_repeated_lines(docs, index_bytes=line_dedup.BYTES_PER_KEY)
    assert [columns for job, columns in written if job == "found_lines"] == [["high", "low", "line"]] * 2
    assert {job for job, _ in written} == {"shared_lines", "line_index", "found_lines"}
    assert got.columns == [*docs.columns, "deduplicated"]
    found = sorted(((r.doc_id, r.deduplicated.n_lines, r.deduplicated.n_dropped, r.deduplicated.text.decode())
                    for r in got.collect()), key=str)
    assert found == sorted(brute_lines(texts), key=str)


def test_repeated_lines_of_sample_documents(spark, odd):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    got = sorted(((r.doc_id, r.n_lines, r.n_dropped, r.kept_sha256)
                  for r in queries.documents_without_repeated_lines(spark, odd).collect()), key=str)
    want = sorted(((i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in brute_lines(docs)), key=str)
    assert got == want


def test_no_documents_for_line_dedup(spark):
    assert line_dedup.drop_repeated_lines(docs_of(spark, [(1, "a")]).limit(0)).count() == 0


def test_perfect_hash_gives_each_key_its_own_place():
    hashes = np.random.default_rng(3).integers(0, 1 << 63, (5000, 2), np.uint64)
    built = line_dedup.MinimalPerfectHash.build(hashes)
    assert sorted(built.find(hashes).tolist()) == list(range(5000))


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(queries.vocabulary_path())


ODD_TEXTS = ["", " ", "Hello wörld's  <|endoftext|>x1", "ΣΑΣ İstanbul", "a\x1cb\x1d c", "é ẛ̣ ﬁ", "x" * 5000,
             "ab" * 300 + "'s", "日本語 テスト 123", "👩‍👩‍👧 !!??", "<|startoftext|><|endoftext|", "don't we'll I'M", "a b　c\x85d",
             "ͅ ̀ q̣̇", "½ ² Ⅷ ٣", "_a_b __", "﻿bom", "\x00nul"]


def test_encoder_equals_the_library(tokenizer):
    own = bpe.encoder(queries.vocabulary_path())
    for text in ODD_TEXTS * 2:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids, text
        assert own.decode(own.encode(text)).decode() == tokenizer.decode(ids, skip_special_tokens=False)


def test_encoded_documents_equal_the_library(spark, odd, tokenizer):
    got = Counter((r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in queries.encoded_documents(spark, odd).collect())
    want = Counter()
    for r in spark.read.parquet(f"{odd}/documents.parquet").collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        text = tokenizer.decode(ids, skip_special_tokens=False).encode()
        want[r.doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text).hexdigest()] += 1
    assert got == want


def test_encode_and_decode_columns(spark, tokenizer):
    docs = docs_of(spark, [(1, "Some words here"), (2, None)])
    path = queries.vocabulary_path()
    got = rows_of(docs.select("doc_id", bpe.decode(path, bpe.encode(path, "text")).alias("text")))
    assert got[1].text == "some</w> words</w> here</w>" and got[2].text == ""


def crc(i):
    return zlib.crc32(("" if i is None else str(i)).encode())


def test_language_model_base_scores_and_gain(spark, odd):
    docs = [(r.doc_id, words(r.text) + [None]) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    counts = Counter(w for i, own in docs if crc(i) % 5 != 1 for w in own)
    total = sum(counts.values())
    space = total + 0.5 * (len(counts) + 1)
    want = sorted(((i, crc(i) % 5 == 1, len(own), sum(counts[w] > 0 for w in own),
                    sum(np.log10((counts[w] + 0.5) / space) for w in own)) for i, own in docs), key=str)
    got = sorted(((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.base_score, r.score, r.train_tokens)
                  for r in queries.language_model_scores(spark, odd).collect()), key=str)
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert np.allclose([g[4] for g in got], [w[4] for w in want])
    assert {g[6] for g in got} == {total}
    held = [g for g in got if g[1]]
    assert sum(g[5] for g in held) > sum(g[4] for g in held)


def test_count_filter_reads_levels_back():
    keys = np.random.default_rng(2).integers(0, 1 << 63, 3000, np.uint64)
    counts = np.random.default_rng(3).integers(1, 500, 3000)
    held = ngram_lm.CountFilter(np.zeros(1 << 16, np.uint64))
    held.add(keys, counts)
    levels = held.levels(keys)
    assert (levels >= 1 + np.floor(np.log2(counts))).all()
    assert (levels == 1 + np.floor(np.log2(counts))).mean() > 0.98
    assert (held.levels(keys + np.uint64(1 << 63)) == 0).mean() > 0.98


def brute_score(text, counts, pairs, texts):
    """The mixture's log10 probability. Counts are known up to a factor of two: the middle, greatest or least stands for them."""
    def top(count):
        return 2 ** int(np.log2(count) + 1) if count else 0

    space = sum(counts.values()) + 0.5 * (len(counts) + 1)
    sums = np.zeros(len(ngram_lm.TRUST))
    for before, word in zip(["", *text], text):
        seen = pairs[before, word]
        paired = min(1, 2 ** int(np.log2(seen)) / (top(counts[before]) - 1 if before else texts)) if seen else 0
        middle = counts[word] if counts[word] < 2 else np.sqrt(0.5) * top(counts[word])
        sums += np.log10((1 - ngram_lm.TRUST) * (middle + 0.5) / space + ngram_lm.TRUST * paired)
    return np.log10(np.mean(10 ** sums))


def test_language_model_segments_follow_the_text():
    for total in (0, 10 ** 6, 10 ** 10, 10 ** 13):
        n = ngram_lm.segment_count(total)
        assert n >= 64 and total / n <= ngram_lm.WORDS_PER_SEGMENT
        keys = np.sort(np.random.default_rng(1).integers(0, 1 << 64, 10_000, np.uint64))
        numbers, cuts = ngram_lm._by_segment(keys, n)
        assert (np.diff(numbers) > 0).all() and numbers[-1] < n and np.diff(cuts).sum() == len(keys)


def test_language_model_keys_shrink_when_shuffled():
    hashes = np.random.default_rng(2).integers(0, 1 << 64, 500_000, np.uint64)
    keys = np.unique(ngram_lm._in_segments(hashes, 64))
    numbers, cuts = ngram_lm._by_segment(keys)
    assert numbers.tolist() == list(range(64))
    rows = ngram_lm._packed_keys(keys, cuts).to_pylist()
    assert all((ngram_lm._unpacked_keys(row) == keys[a:b].astype(np.uint32)).all() for row, a, b in zip(rows, cuts, cuts[1:]))
    assert sum(len(pa.compress(row, "lz4", asbytes=True)) for row in rows) < 0.8 * 4 * len(keys)


def test_language_model_scores_large_chunks_in_little_memory():
    words = np.random.default_rng(4).integers(0, 50_000, (4000, 250))
    texts = [" ".join(map(str, row)).encode() for row in words.tolist()]
    rows = pa.record_batch({"row": pa.array(range(4000), pa.int64()), "id": pa.array(range(4000), pa.int64()), "text": pa.array(texts, pa.binary())})
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, rows.schema) as stream:
        stream.write_batch(rows)
    keys = np.unique(ngram_lm._in_segments(ngram_lm._keys(*ngram_lm._hash_texts(rows)), 64))
    chunk = pa.record_batch({"rows": pa.array([out.getvalue().to_pybytes()], pa.binary()), "levels": pa.array([[bytes(len(keys))]], pa.list_(pa.binary()))})
    model = ngram_lm.Model(np.zeros(0, np.uint64), np.zeros(0, np.int64), 1000, 100, 10)
    score = ngram_lm._score_batches(SimpleNamespace(value=model), 64)
    tracemalloc.start()
    scored = sum(part.num_rows for part in score(iter([chunk])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scored == 4000
    assert peak < 13 * sum(map(len, texts))


@pytest.mark.parametrize("per_segment", [1 << 21, 10])
def test_language_model_keeps_every_pair(spark, monkeypatch, per_segment):
    monkeypatch.setattr(ngram_lm, "WORDS_PER_SEGMENT", per_segment)
    rng = np.random.default_rng(6)
    texts = [" ".join(f"w{x}" for x in rng.zipf(1.3, 12) % 3000) for _ in range(600)]
    own = [[*t.split(), None] for t in texts]
    counts, pairs = Counter(w for t in own for w in t), Counter(p for t in own for p in zip(["", *t], t))
    assert sum(n == 1 for n in pairs.values()) > 1000
    docs = docs_of(spark, enumerate(texts)).repartition(3)
    got = rows_of(ngram_lm.score_texts(docs, docs))
    # A Bloom filter may take a count for a higher one now and then.
    assert np.mean([np.isclose(got[i].score, brute_score(t, counts, pairs, len(texts))) for i, t in enumerate(own)]) > 0.95


def test_language_model_scores_alike_however_many_words_are_common(spark, monkeypatch):
    docs = docs_of(spark, [(i, "the cat sat on the mat " * (i % 3 + 1) + f"word{i}") for i in range(30)])
    scores = []
    for common in (1, 1000):
        monkeypatch.setattr(ngram_lm, "COMMON_WORDS", common)
        scores.append({i: (r.score, r.n_known, round(r.base_score, 9)) for i, r in rows_of(ngram_lm.score_texts(docs, docs)).items()})
    assert scores[0] == scores[1]


def test_language_model_odd_rows(spark):
    docs = docs_of(spark, [(1, "a b a b"), (1, "a b a b"), (2, None), (None, "zzz " * 30_000)])
    got = sorted(((r.doc_id, r.n_tokens, r.n_known) for r in ngram_lm.score_texts(docs, docs.limit(0)).collect()), key=str)
    assert got == sorted([(1, 5, 0), (1, 5, 0), (2, 1, 0), (None, 30_001, 0)], key=str)
    assert ngram_lm.score_texts(docs.limit(0), docs).count() == 0


def test_toxicity_on_held_out_documents(spark, sf01):
    scored = rows_of(queries.toxicity_scores(spark, sf01))
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    pairs = [(r.predicted, labels[i]) for i, r in scored.items() if r.held_out and labels.get(i) is not None]
    hits = sum(p == t == 1 for p, t in pairs)
    # Some of these labels have nothing to do with the text, and some languages have few toxic examples.
    assert hits / sum(t == 1 for _, t in pairs) > 0.6
    assert hits / sum(p == 1 for p, _ in pairs) > 0.75


def test_toxicity_odd_rows(spark):
    docs = docs_of(spark, [(1, None), (2, ""), (3, "word " * 40_000), (None, "x"), (3, "\n")])
    labels = spark.createDataFrame([(1, 1), (None, 1), (2, None), (3, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        got = docs.select(toxicity.score(toxicity.fit(docs, known), "text").alias("s")).collect()
        assert len(got) == 5 and all(0 <= r.s < toxicity.THRESHOLD for r in got)
