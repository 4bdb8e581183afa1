"""The operations of this package over a data folder, each ``(spark, data_dir)``, with production parameters."""
from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm import (bpe, decontaminate, hard_negatives, line_dedup, ngram_lm, simhash, token_shards, topk,
                           toxicity, url_filter)
from wardwatch.session import new_run_dir

# Sites whose pages are taken or left: host, path and verdict.
SITE_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
              ("com", "/fr/", "allow"), ("com", "/de/", "block")]
WORD_BPE, BYTE_BPE = "word_bpe_49k.json", "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(column: str, folds: int) -> Column:
    """A fixed fold number of an id: the CRC-32 of its text, modulo ``folds``. A missing id counts as empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def vocabulary_path(name: str = WORD_BPE) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best matches of every hundredth embedding among all others, by integer inner product."""
    vectors = _table(spark, data_dir, "embeddings")
    return topk.search(vectors, vectors.where("vec_id % 100 = 0"), k=10, scale=1024)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near duplicates (four-word shingles, 4 bits)."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's verdict under the site rules, with the rule that decided it."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_filter.judge(_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents; a fifth of them is held out from training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scores = ngram_lm.score_texts(docs, docs.where(_fold("doc_id", 5) != 1))
    return scores.select("doc_id", (_fold("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in documents: one row for each document and passage."""
    marked = decontaminate.mark_leaks(_table(spark, data_dir, "documents").select("doc_id", "text"),
                                      _table(spark, data_dir, "benchmark"))
    found = F.explode(F.arrays_zip("leaks.item_ids", "leaks.shares"))
    return marked.select("doc_id", found.alias("leak")).select(
        "doc_id", F.col("leak.item_ids").alias("item_id"), F.col("leak.shares").alias("share"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; labels of a quarter of them are held out from training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _table(spark, data_dir, "labels").where(_fold("doc_id", 4) != 2))
    return docs.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"),
                       toxicity.score(model, "text").alias("score")).withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens, and digests of the token ids and of the decoded text, of every document."""
    docs = _table(spark, data_dir, "documents")
    return docs.select("doc_id", bpe.round_trip(vocabulary_path(), "text").alias("bpe")).select(
        "doc_id", (F.length("bpe.ids") / 4).cast("long").alias("n_tokens"), F.sha2("bpe.ids", 256).alias("ids_sha256"),
        F.sha2("bpe.decoded", 256).alias("decoded_sha256"))


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shards of token ids in training order; one row per record with a digest of its ids."""
    written = token_shards.write_training_order(_table(spark, data_dir, "documents"), new_run_dir(spark, "token_shards"),
                                                vocabulary_path(BYTE_BPE))
    return written.withColumn("tokens", F.sha2("tokens", 256))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the long lines that at least 5 documents hold."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs, min_docs=5, min_chars=40).select(
        "doc_id", F.col("deduplicated.n_lines").cast("long").alias("n_lines"),
        F.col("deduplicated.n_dropped").cast("long").alias("n_dropped"),
        F.sha2("deduplicated.text", 256).alias("kept_sha256"))


def hard_negatives_of_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, with the labels of every seventh moved on by one."""
    vectors = _table(spark, data_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = vectors.select("vec_id", moved.alias("label"), "embedding")
    return hard_negatives.mine(vectors, vectors.where("vec_id % 50 = 0"))
