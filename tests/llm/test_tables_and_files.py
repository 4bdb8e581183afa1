"""Search, URL rules, leaks, token shards and archive audits on made-up rows and the sample tables."""
import glob
import hashlib
import math
import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tiktoken.load import load_tiktoken_bpe

from wardwatch.llm import decontaminate, merkle, queries, token_shards, topk, url_filter


def brute_search(rows, k=10):
    """Each hundredth vector's best matches, every pair scored."""
    rows = [(i, [math.floor(1024 * float(x)) for x in v]) for i, v in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    asked = {}
    for i, v in rows:
        if i % 100 == 0:
            asked[i] = max(v, asked.get(i, v))
    return sorted((q, rank, i, -s) for q, v in asked.items() for rank, (s, i) in enumerate(
        sorted((-score(v, w), i) for i, w in rows if i != q)[:k], 1))


def test_search_matches_all_pairs(spark, odd, monkeypatch):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()]
    want = brute_search(rows)
    for size in (1 << 13, 100):
        monkeypatch.setattr(topk, "VECTORS_PER_BLOCK", size)
        got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in queries.nearest_vectors(spark, odd).collect())
        assert got == want


def test_search_odd_vectors(spark):
    rows = [(0, [1.0, -0.5]), (1, [1.0, -0.5]), (2, [1.0, -0.5]), (3, None), (4, [float("nan"), 1.0]), (5, [None, 1.0]),
            (6, []), (7, [2.0]), (None, [1.0, 1.0]), (100, [-1.0, 0.25]), (8, [float("inf"), 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = topk.search(frame, frame.where("vec_id % 100 = 0"))
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found.collect()) == brute_search(rows)
    assert topk.search(frame.limit(0), frame).count() == 0


def test_components_out_of_range_are_an_error(spark):
    frame = spark.createDataFrame([(0, [1.0]), (1, [65_537.0])], "vec_id long, embedding array<float>")
    with pytest.raises(Exception, match="beyond"):
        topk.search(frame, frame).collect()


def test_index_stops_early_and_keeps_every_member():
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 20, (4000, 16)).astype(np.int64)
    vectors[:40] *= 12
    index = topk.ImpactIndex(vectors)
    sizes = []
    found = dict(index.possible(vectors[:20], 10))
    assert sorted(found) == list(range(20))
    for i, rows in found.items():
        sizes.append(len(rows))
        scores = vectors @ vectors[i]
        assert set(np.flatnonzero(scores >= np.sort(scores)[-10])) <= set(rows.tolist())
    assert np.mean(sizes) < 1000


def brute_verdict(url):
    if "://" not in (url or ""):
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([rest.index(c) for c in "/?#" if c in rest] or [len(rest)])
    host, tail = rest[:cut].lower(), rest[cut:]
    path = tail[:min([tail.index(c) for c in "?#" if c in tail] or [len(tail)])]
    fits = [(len(h + p), h + p, v) for h, p, v in queries.SITE_RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_pages_are_judged_by_the_longest_rule(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url").collect()
    got = sorted(((r.page_id, r.host, r.path, r.rule, r.verdict) for r in queries.judged_pages(spark, odd).collect()), key=str)
    assert got == sorted(((r.page_id, *brute_verdict(r.url)) for r in pages), key=str)


def test_made_up_urls(spark):
    urls = [None, "", "no scheme", "http://ORG/", "http://a.org", "x://example.org/en/12?q", "http://u@Sub.Example.org/es/a#b",
            "http://notexample.org/es/", "http://x.com/de/", "http://x.com/fr", "http://a.com/fr/\nb", "http://é.com/de/é",
            "a://b://c.org/", "http://example.org/en/1", "http://com/de/"]
    rules = spark.createDataFrame(queries.SITE_RULES, "host string, path string, verdict string")
    frame = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls * 2)], "page_id int, url string, block int")
    got = url_filter.judge(frame, rules).collect()
    assert len(got) == len(urls) * 2
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == brute_verdict(r.url), r.url
    assert {r.verdict for r in url_filter.judge(frame, rules.limit(0)).collect()} == {"allow"}


def test_bloom_filter_passes_listed_keys_and_few_others(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    bloom = url_filter.bloom_filter(keys.limit(10_000), 625)
    assert url_filter.possible(keys.limit(10_000), bloom, 625).count() == 10_000
    others = spark.range(10_000).select(F.concat(F.lit("other"), "id").alias("key"))
    assert url_filter.possible(others, bloom, 625).count() < 500


def test_leaks_are_found_whole_and_paraphrased(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    items = {r.item_id: r.text for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()}
    want = {(r.doc_id, i) for r in docs for i, t in items.items() if t in (r.text or "")}
    got = {(r.doc_id, r.item_id): r.share for r in queries.benchmark_leaks(spark, sf001).collect()}
    assert want and want <= set(got)
    assert len(got) <= len(want) + 2
    filler = " ".join(f"other{i}" for i in range(300))
    changed = []
    for i, text in items.items():
        own = text.split()
        own[3::9] = ["changed"] * len(own[3::9])
        changed.append((i, f"{filler} {' '.join(own)} {filler}", "clash"))
    changed += [(None, None, None), (-1, filler, "x"), (-2, "", "x")]
    frame = spark.createDataFrame(changed, "doc_id long, text string, item_ids string")
    marked = decontaminate.mark_leaks(frame, spark.read.parquet(f"{sf001}/benchmark.parquet"))
    found = {r.doc_id: r.leaks.item_ids for r in marked.collect()}
    assert np.mean([i in found[i] for i in items]) >= 0.9
    assert not found[None] and not found[-1] and not found[-2]


def test_answers_must_be_there(spark):
    asked = "which made up river runs through the invented town of example"
    benchmark = spark.createDataFrame([(1, asked, "the blue one"), (None, "x y z", None), (3, None, None)],
                                      "item_id long, text string, answer string")
    docs = spark.createDataFrame([(1, f"{asked} the blue one"), (2, f"{asked} nobody knows")], "doc_id long, text string")
    assert decontaminate.mark_leaks(docs, benchmark.limit(0)).where("size(leaks.item_ids) > 0").count() == 0
    found = decontaminate.mark_leaks(docs, benchmark).where("size(leaks.item_ids) > 0").collect()
    assert [r.doc_id for r in found] == [1]


def test_short_passages_among_many_others(spark):
    rng = np.random.default_rng(8)
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 4000, 6 if i % 2 else 40)) for i in range(320)]
    benchmark = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(texts)), (2, "nothing of it")], "doc_id long, text string")
    found = {r.doc_id: r.leaks.item_ids for r in decontaminate.mark_leaks(docs, benchmark).collect()}
    assert sorted(found[1]) == list(range(320)) and not found[2]


def test_copies_without_their_end_and_empty_answers(spark):
    text = " ".join(f"made{i}" for i in range(38))
    docs = spark.createDataFrame([(1, text.rsplit(" ", 3)[0]), (2, text.rsplit(" ", 12)[0])], "doc_id long, text string")
    plain = spark.createDataFrame([(1, text)], "item_id long, text string")
    for benchmark in (plain, plain.withColumn("answer", F.lit(""))):
        found = decontaminate.mark_leaks(docs, benchmark).where("size(leaks.item_ids) > 0").collect()
        assert [r.doc_id for r in found] == [1]


def test_permutation_is_dense_and_keyed():
    for n in (1, 2, 5, 1000, 4097):
        orders = [token_shards.permute(np.arange(n), n, key) for key in (1, 2)]
        assert all(sorted(o.tolist()) == list(range(n)) for o in orders)
        assert n < 1000 or (orders[0] != orders[1]).mean() > 0.9


def test_token_shards_hold_every_text(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    path, vocabulary = str(tmp_path / "shards"), queries.vocabulary_path(queries.BYTE_BPE)
    read = token_shards.write_training_order(docs, path, vocabulary, key=3, length=64, per_shard=500).collect()
    n = len(read)
    assert sorted(r.slot for r in read) == list(range(n))
    assert all(r.slot == r.shard * 500 + r.offset // token_shards.record_type(64).itemsize for r in read)
    files = glob.glob(f"{path}/shard=*/part-*")
    assert len(files) == -(-n // 500) and sum(map(os.path.getsize, files)) == n * token_shards.record_type(64).itemsize
    by_slot = {r.slot: r for r in read}
    in_order = [by_slot[s] for s in token_shards.permute(np.arange(n), n, 3).tolist()]
    tokens = np.concatenate([np.frombuffer(r.tokens, "<u2")[:r.n_tokens] for r in in_order])
    own = token_shards.encoding(vocabulary)
    texts = [own.decode(part.tolist()) for part in np.split(tokens, np.flatnonzero(tokens == own.max_token_value + 1) + 1)[:-1]
             for part in [part[:-1]]]
    assert sorted(texts) == sorted(r.text or "" for r in docs.collect())


def test_audit_names_every_damaged_record(spark):
    rows = [(f"a{i % 3}", (i // 3) * 70_000, bytes([i % 250]) * 5) for i in range(600)] + [(None, None, None)]
    other = [r for i, r in enumerate(rows) if i != 17]
    other[40] = (*other[40][:2], b"damaged on purpose")
    other += [("a9", 5, b"extra")]
    frames = [spark.createDataFrame(x, "archive string, offset long, content binary") for x in (rows, other)]
    got = {(r.archive, r.offset, r.problem) for r in merkle.audit(*frames).collect()}
    assert got == {(*rows[17][:2], "missing_b"), (*other[40][:2], "changed"), ("a9", 5, "missing_a")}
    assert merkle.audit(frames[0], frames[0]).count() == 0
    assert merkle.audit(frames[0].limit(0), frames[0].limit(0)).count() == 0


def test_records_without_an_offset_stay_in_small_groups(spark):
    rows = [("a", None, b"%d" % (i % 500)) for i in range(1500)]
    frames = [spark.createDataFrame(x, "archive string, offset long, content binary") for x in (rows, [*rows[1:], ("a", None, b"new")])]
    hashes = merkle.record_hashes(frames[0])
    assert hashes.count() == 500 and hashes.agg(F.max(F.length("hash"))).first()[0] < 80
    assert merkle.audit(frames[0], frames[0]).count() == 0
    got = sorted((r.offset, r.problem) for r in merkle.audit(*frames).collect())
    assert got == [(-1, "changed"), (-1, "missing_a")]


def test_training_order_query_holds_an_independent_encoding(spark, sf0001):
    """The sample is one file, so its texts follow one another; each 512 of their ids make a record."""
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()
    ranks = load_tiktoken_bpe(queries.vocabulary_path(queries.BYTE_BPE))
    encode = tiktoken.Encoding("plain", pat_str=token_shards.SPLIT, special_tokens={}, mergeable_ranks=ranks).encode_ordinary
    ids = [i for doc in docs for i in [*encode(doc.text or ""), len(ranks)]]
    ids += [len(ranks)] * (-len(ids) % 512)
    want = sorted(hashlib.sha256(np.array(ids[at:at + 512], "<u2").tobytes()).hexdigest() for at in range(0, len(ids), 512))
    found = queries.training_order(spark, sf0001).collect()
    assert sorted(r.slot for r in found) == list(range(len(want)))
    assert sorted(r.tokens for r in found) == want
