"""Corpus preparation from raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run``
writes what a stage returns as Parquet in the shared work folder and reads it back as
the next stage's documents. All stages but the last return the columns of the documents.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm import bpe, decontaminate, line_dedup, simhash, toxicity
from wardwatch.llm.frames import free_name, save
from wardwatch.llm.queries import vocabulary_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labels, lets through."""
    model = toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(toxicity.score(model, "text") < toxicity.THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the long lines that many of them repeat; ``n_chars`` follows where a text changed."""
    out = free_name(docs, "deduplicated")
    marked = line_dedup.drop_repeated_lines(docs, out)
    changed = F.col(f"{out}.n_dropped") > 0
    text = F.when(changed, F.col(f"{out}.text").cast("string")).otherwise(F.col("text"))
    return marked.select(*[text.alias(c) if c == "text" else F.when(changed, F.length(text)).otherwise(F.col(c)).cast("long")
                           .alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs, shingle=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    out = free_name(docs, "leaks")
    marked = decontaminate.mark_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), out)
    return marked.where(F.size(f"{out}.item_ids") == 0).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids (binary, 32 bits each) of each document, with the text that they decode to."""
    return docs.select("doc_id", bpe.round_trip(vocabulary_path(), "text").alias("bpe")).select(
        "doc_id", (F.length("bpe.ids") / 4).cast("long").alias("n_tokens"), "bpe.ids",
        F.col("bpe.decoded").cast("string").alias("decoded"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), "pipeline")
    return docs
