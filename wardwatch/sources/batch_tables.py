"""Tables written in many small batches, and their upkeep.

A batch table is a folder with one partition ``batch=<number>`` for each write. Continuous jobs add thousands of
them, and every reader opens every file. ``compact`` merges them into few files of a set size. These lie in
``_merged``, a folder that plain readers and file streams pass over, so a stream that reads the table never
takes merged rows as new. A version file in ``_versions`` names the merged files and the batches that they
hold. It takes effect when its last line is written: a run that stops earlier changes nothing, and a reader sees the table
before or after it, whole. Readers use ``read_batches``. Jobs go on adding batches as before.

Batches that were merged stay on disk for streams that haven't read them yet. ``superseded`` lists what may be
deleted once no stream or reader needs it.
"""
from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wardwatch.sources.sinks import list_batches, new_number

END = "end"
# One task sorts and writes each merged file, so larger files would leave most of a cluster idle during a merge.
FILE_BYTES = 64 << 20


@dataclass
class Version:
    """The merged files in force, with their sizes in bytes, and the batches whose rows they hold."""
    files: dict[str, int] = field(default_factory=dict)
    batches: set[str] = field(default_factory=set)


def _open_folder(spark: SparkSession, path: str):
    """The file system of ``path`` and a function that makes its paths."""
    jvm = spark.sparkContext._jvm
    new_path = jvm.org.apache.hadoop.fs.Path
    return new_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), new_path


def _names(spark: SparkSession, path: str) -> list[str]:
    files, new_path = _open_folder(spark, path)
    return sorted(s.getPath().getName() for s in files.listStatus(new_path(path))) if files.exists(new_path(path)) else []


def _version(spark: SparkSession, path: str) -> Version | None:
    """The newest complete version of the table, or None before the first merge."""
    files, new_path = _open_folder(spark, path)
    for name in reversed(_names(spark, f"{path}/_versions")):
        stream = files.open(new_path(f"{path}/_versions/{name}"))
        try:
            lines = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")
        finally:
            stream.close()
        if lines[-1] == END:
            return Version(json.loads(lines[0]), set(json.loads(lines[1])))
    return None


def _publish(spark: SparkSession, path: str, version: Version) -> None:
    """Put a version into force."""
    files, new_path = _open_folder(spark, path)
    text = "\n".join([json.dumps(version.files), json.dumps(sorted(version.batches)), END])
    # Numbers rise with time. Each version is complete in itself, so of two merges at once the later one counts.
    stream = files.create(new_path(f"{path}/_versions/{new_number():020d}"), False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def _read_pieces(spark: SparkSession, path: str, schema: T.StructType, files: list[str], batches: list[str]) -> DataFrame:
    out = spark.createDataFrame([], schema)
    if files:
        out = spark.read.schema(schema).parquet(*[f"{path}/_merged/{f}" for f in files])
    if batches:
        new = spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/batch={b}" for b in batches])
        out = out.unionByName(new) if files else new
    return out.select(*schema.names)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a batch table. ``schema`` has a string column ``batch``, the number of the write that a row came with."""
    version = _version(spark, path)
    if version is None:
        return spark.read.schema(schema).parquet(path)
    fresh = [b for b in list_batches(spark, path) if b not in version.batches]
    return _read_pieces(spark, path, schema, sorted(version.files), fresh)


def compact(spark: SparkSession, path: str, schema: T.StructType, order_by: str = "id", file_bytes: int = FILE_BYTES) -> int:
    """Merge small pieces of a batch table into files of about ``file_bytes``; returns how many pieces went into them.

    Pieces are batches not merged yet and merged files below half that size; larger ones stay as they are, so a run
    costs as much as was added since the last one. Rows keep all their columns, ``batch`` included. Each file holds a range of
    ``order_by``, so that searches by it skip files. A batch that its writer repeats later keeps its merged rows.
    """
    version = _version(spark, path) or Version()
    files, new_path = _open_folder(spark, path)
    fresh = {b: files.getContentSummary(new_path(f"{path}/batch={b}")).getLength()
             for b in list_batches(spark, path) if b not in version.batches}
    small = {f: size for f, size in version.files.items() if size < file_bytes // 2}
    if len(fresh) + len(small) < 2:
        return 0
    rows = _read_pieces(spark, path, schema, sorted(small), sorted(fresh))
    run = f"{new_number():020d}"
    count = -(-(sum(fresh.values()) + sum(small.values())) // file_bytes)
    (rows.repartitionByRange(max(1, count), order_by).sortWithinPartitions(order_by)
     .write.parquet(f"{path}/_merged/{run}"))
    merged = {f"{run}/{s.getPath().getName()}": s.getLen() for s in files.listStatus(new_path(f"{path}/_merged/{run}"))
              if s.getPath().getName().endswith(".parquet")}
    kept = {f: size for f, size in version.files.items() if f not in small}
    # Batches deleted since the last merge need no mention any more.
    present = set(list_batches(spark, path))
    _publish(spark, path, Version(kept | merged, (version.batches & present) | set(fresh)))
    return len(fresh) + len(small)


def superseded(spark: SparkSession, path: str) -> list[str]:
    """Folders and files under ``path`` that readers no longer use: merged batches, and merged files that were merged again."""
    version = _version(spark, path)
    if version is None:
        return []
    merged = [f"{run}/{f}" for run in _names(spark, f"{path}/_merged") for f in _names(spark, f"{path}/_merged/{run}")
              if f.endswith(".parquet")]
    return ([f"batch={b}" for b in list_batches(spark, path) if b in version.batches]
            + [f"_merged/{f}" for f in merged if f not in version.files])
