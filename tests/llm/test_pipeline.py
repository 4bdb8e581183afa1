"""The corpus pipeline's stages on odd rows: missing, empty, very long and repeated ones, none at all, and clashing columns.

All texts are made up for the tests, the words of the toxic ones included.
"""
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, fingerprint string, component_id string, "
          "leaks string, deduplicated string, linked string, ids string")
SYLLABLES = ["ka", "ro", "mi", "ten", "sol", "va", "du", "pel", "nor", "is", "qua", "bri"]
PASSAGE = " ".join(f"passage{i}" for i in range(30))
LINE = "This made-up line stands in many documents and is long enough"


def sentence(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES, k=3)) for _ in range(n))


def toxic_text(seed):
    return f"{sentence(seed, 20)} grolmax zutfrek {sentence(-seed, 5)} grolmax vilnash you zutfrek"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Plain texts 0 to 299, toxic texts 300 to 399, all labelled, and one benchmark passage."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: sentence(i, 40) for i in range(300)} | {i: toxic_text(i) for i in range(300, 400)}
    documents(spark, list(texts.items())).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 300)) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "xx", None, len(t or ""), *["own"] * 6) for i, t in rows], SCHEMA)


ODD = [(1000, None), (1001, ""), (1002, " \n\t "), (1003, sentence(5000, 200_000)), (1004, sentence(5001, 60)),
       (1004, sentence(5001, 60)), (None, sentence(5002, 60)), (1005, "\0 ünï 語 \U0001f600 " + sentence(5003, 30))]


def kept(df):
    return Counter((r.doc_id, r.text) for r in df.select("doc_id", "text").collect())


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_filters_keep_columns_and_accept_no_rows(spark, tables, name, stage):
    docs = documents(spark, ODD)
    got = stage(spark, docs, tables)
    assert got.columns == docs.columns and got.dtypes == docs.dtypes
    assert got.where("fingerprint <> 'own' or leaks <> 'own' or ids <> 'own'").isEmpty()
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_toxic_documents_go_and_odd_ones_stay(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").unionByName(documents(spark, ODD + [(2000, toxic_text(9000))]))
    got = kept(corpus_pipeline.drop_toxic(spark, docs, tables))
    assert got == Counter(ODD) + Counter({(i, sentence(i, 40)): 1 for i in range(300)})


def test_repeated_lines_go_from_all_but_the_last_document(spark, tables):
    shared = [(i, f"{sentence(i, 10)}\n{LINE}\n{sentence(-i, 10)}") for i in range(1, 7)]
    got = corpus_pipeline.drop_repeated_lines(spark, documents(spark, ODD + shared), tables)
    want = [(i, t.replace(f"\n{LINE}", "") if i < 6 else t) for i, t in shared]
    rows = kept(got)
    assert all(rows[row] == 1 for row in want) and sum(rows.values()) == len(ODD + shared)
    assert rows - Counter(want) == Counter(ODD)
    assert got.where("doc_id < 7").where(F.col("n_chars") != F.length("text")).isEmpty()


def test_one_document_of_each_group_stays(spark, tables):
    text = sentence(7000, 300)
    near = [(10, text), (11, text), (12, text.upper()), (13, sentence(7001, 300))]
    got = kept(corpus_pipeline.drop_near_duplicates(spark, documents(spark, ODD + near), tables))
    # Texts without words are alike, and so are the two equal rows.
    odd = {row for row in ODD if row[0] not in (1001, 1002)}
    assert got == Counter(odd | {(10, text), (13, sentence(7001, 300))})


def test_documents_with_a_passage_go(spark, tables):
    leaks = [(20, PASSAGE), (21, f"{sentence(1, 3000)} {PASSAGE} {sentence(2, 3000)}"), (22, " ".join(PASSAGE.split()[:8]))]
    got = kept(corpus_pipeline.drop_benchmark_leaks(spark, documents(spark, ODD + leaks), tables))
    assert got == Counter(ODD + leaks[2:])


def test_encoding_gives_every_text_back(spark, tables):
    got = corpus_pipeline.encode(spark, documents(spark, ODD), tables).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(i) for i, _ in ODD)
    for row in got:
        assert len(np.frombuffer(row.ids, "<u4")) == row.n_tokens
        assert (row.n_tokens == 0) == (row.decoded == "") == (row.doc_id in (1000, 1001, 1002))


def test_whole_run_keeps_clean_documents(spark, tables):
    got = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, tables).collect()}
    assert set(got) == set(range(300)) and min(got.values()) > 0
