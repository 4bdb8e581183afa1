"""Strict decoding of message values into JSON events, as column expressions.

A value decodes when it is valid UTF-8 and holds exactly one standard JSON
document, white space around it allowed. Spark's variant parser rejects single
quotes, NaN, leading zeros and duplicate keys, but stops at the end of the
first document and ignores what follows. To also reject trailing text, the
text is parsed inside a two-element array whose second element is a fixed end
marker: the result has both elements only when the whole text is one
document followed by nothing but white space.

Everything here is built from JVM-side functions, so decoding runs inside
whole-stage code generation with no Python per row.
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# End marker appended after the text; a real message would have to contain
# this exact JSON string, followed by the closing bracket, to fool the check.
RECORD_END = "wardwatch:end-of-record:7f3c9b2e"

# Message shapes, one per record.
SHAPES = ("null_value", "bad_utf8", "malformed", "object", "array", "empty_array", "scalar")


def is_object(v: Column) -> Column:
    """True for an object. Only objects convert to a struct, and asking for one is cheaper than naming the whole schema."""
    return F.try_variant_get(v, "$", "struct<_:boolean>").isNotNull()


def parse_document(value: Column) -> tuple[Column, Column]:
    """(valid_utf8, document) for a binary message value.

    ``document`` is a variant, or null when the value is null, not UTF-8 or
    not exactly one JSON document. The wrapped array holds exactly the
    document and the end marker when, and only when, nothing but white space
    follows the document; elements are read by path, without copying the array.
    """
    text = value.cast("string")
    valid = F.is_valid_utf8(text)
    wrapped = F.when(valid, F.try_parse_json(
        F.concat(F.lit("["), text, F.lit('\n,"' + RECORD_END + '"]'))))
    single = ((F.try_variant_get(wrapped, "$[1]", "string") == F.lit(RECORD_END))
              & F.try_variant_get(wrapped, "$[2]", "variant").isNull())
    return valid, F.when(single, F.try_variant_get(wrapped, "$[0]", "variant"))


def with_decoded(df, value_col: str = "value"):
    """Add ``doc`` (variant), ``shape``, ``events`` (array of event objects) and ``n_events``.

    An object is one event; an array yields its elements before the first
    element that is not an object (nested arrays are not flattened); any other
    JSON yields none. Of a key that an object repeats, the last value counts, whatever the session was set to.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    value = F.col(value_col)
    valid, doc = parse_document(value)
    # A document's first character tells objects and arrays apart from all else.
    first = F.substring(F.ltrim(value.cast("string"), F.lit(" \t\r\n")), 1, 1)
    df = df.withColumn("_valid_utf8", valid).withColumn("doc", doc)
    df = df.withColumn("_kind", F.when(F.col("doc").isNotNull(), first))
    obj = F.coalesce(F.col("_kind") == "{", F.lit(False))
    arr = F.coalesce(F.col("_kind") == "[", F.lit(False))
    df = df.withColumn("_elems", F.when(arr, F.try_variant_get("doc", "$", "array<variant>")))
    first_bad = F.array_position(F.transform("_elems", lambda e: is_object(e)), False)
    n_from_array = F.when(first_bad == 0, F.array_size("_elems")).otherwise(first_bad - 1)
    df = df.withColumn("n_events", F.when(obj, F.lit(1)).when(arr, n_from_array)
                       .otherwise(F.lit(0)).cast("int"))
    df = df.withColumn("events", F.when(obj, F.array("doc"))
                       .when(arr, F.slice("_elems", 1, F.col("n_events"))))
    shape = (F.when(value.isNull(), "null_value")
             .when(~F.col("_valid_utf8"), "bad_utf8")
             .when(F.col("doc").isNull(), "malformed")
             .when(obj, "object")
             .when(arr, F.when(F.array_size("_elems") == 0, "empty_array").otherwise("array"))
             .otherwise("scalar"))
    return df.withColumn("shape", shape).drop("_valid_utf8", "_kind", "_elems")


def field_value(event: Column, key: str) -> tuple[Column, Column]:
    """(text, invalid) of one top-level field of an event object.

    Missing keys and JSON null give null; strings are returned unchanged;
    numbers and booleans give their JSON text, in full and without an exponent
    that the sender did not write; an object or array is invalid
    and gives null text. A number written with a fraction keeps one (``100.0``). The
    parser keeps such numbers as decimals with trailing zeros removed, so
    ``100.0`` arrives as a scale-0 decimal; since integers of up to 18 digits
    arrive as BIGINT, a decimal with a fraction or with at most 18 digits was
    written with a fraction.
    """
    raw = F.variant_get(event, f"$.{key}", "variant")
    kind = F.schema_of_variant(raw)
    invalid = F.coalesce(F.startswith(kind, F.lit("OBJECT")) | F.startswith(kind, F.lit("ARRAY")),
                         F.lit(False))
    precision = F.regexp_extract(kind, r"^DECIMAL\((\d+),(\d+)\)$", 1).try_cast("int")
    scale = F.regexp_extract(kind, r"^DECIMAL\((\d+),(\d+)\)$", 2).try_cast("int")
    fractional = F.startswith(kind, F.lit("DECIMAL")) & ((scale > 0) | (precision <= 18))
    text = F.when(fractional, F.concat(F.to_json(raw), F.when(scale > 0, "").otherwise(".0"))) \
        .otherwise(F.variant_get(raw, "$", "string"))
    return F.when(~invalid, text), invalid


def is_json_string(event: Column, key: str) -> Column:
    """True when the field ``key`` holds a JSON string."""
    return F.coalesce(F.schema_of_variant(F.variant_get(event, f"$.{key}", "variant")) == F.lit("STRING"),
                      F.lit(False))


def top_level_keys(event: Column) -> Column:
    """Array of the top-level key names of an event object."""
    return F.map_keys(F.try_variant_get(event, "$", "map<string,variant>"))
