"""Anomaly classifier: training rows, category vocabularies, features, tree, scoring.

The model is a Spark ML pipeline: one multi-column string indexer, a vector
assembler and a decision tree. The indexer's vocabularies are computed with a
distributed group-by (frequency descending, ties by code-point order of the
value), checked against the tree's bin limit, and only then turned into the
indexer; the vocabularies are at most ``MAX_BINS - 1`` values per column, so
they are small enough to hold in the model.
"""
from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.calendar import CALENDAR_COLUMNS, with_calendar
from wardwatch.functions.timeparse import parse_exact_timestamp

# (training extract column, feature column), in feature order.
CATEGORIES = (("EventType", "event_type"), ("Location", "location"), ("Severity", "severity"),
              ("Details", "details"))
INDEX_COLUMNS = {"event_type": "type_index", "location": "location_index", "severity": "severity_index",
                 "details": "details_index"}
FEATURES = [INDEX_COLUMNS[c] for _, c in CATEGORIES] + list(CALENDAR_COLUMNS)

# Tree settings: depth 10, 128 bins, Gini impurity, 80/20 split with seed 42.
MAX_DEPTH = 10
MAX_BINS = 128
SPLIT = (0.8, 0.2)
SEED = 42


class VocabularyTooLarge(ValueError):
    """A categorical column has more distinct values than the tree can bin."""


def training_rows(raw: DataFrame) -> DataFrame:
    """Extract rows with snake_case names, parsed time, label and ``usable``.

    A row is usable when its Timestamp is exactly ``yyyy-MM-dd HH:mm:ss`` and
    a valid time and its label is present; other rows are kept but marked.
    """
    rows = raw.select(*[F.col(src).alias(dst) for src, dst in CATEGORIES],
                      parse_exact_timestamp(F.col("Timestamp")).alias("event_time"),
                      F.col("Is_Anomaly").cast("int").alias("label"))
    return rows.withColumn("usable", F.col("event_time").isNotNull() & F.col("label").isNotNull())


def category_frequencies(usable: DataFrame, *keys: str) -> DataFrame:
    """(column, value, count) for every non-null category value of the usable rows, for each value of ``keys``."""
    pairs = F.array(*[F.struct(F.lit(src).alias("column"), F.col(dst).alias("value")) for src, dst in CATEGORIES])
    return (usable.select(*keys, F.explode(pairs).alias("p")).select(*keys, "p.column", "p.value")
            .where(F.col("value").isNotNull())
            .groupBy(*keys, "column", "value").agg(F.count(F.lit(1)).alias("count")))


def frequencies_before(monthly: DataFrame, month) -> DataFrame:
    """Category frequencies of all months before ``month``, from the small table of each month's frequencies."""
    return monthly.where(F.col("month") < F.lit(month)).groupBy("column", "value").agg(F.sum("count").alias("count"))


def vocabulary_sizes(freq: DataFrame, max_bins: int = MAX_BINS) -> DataFrame:
    """(column, values, fits): distinct values per column and whether the tree can bin them.

    One index is reserved for null and unseen values, so at most
    ``max_bins - 1`` values fit.
    """
    sizes = freq.groupBy("column").agg(F.count(F.lit(1)).alias("values"))
    cols = freq.sparkSession.createDataFrame([(src,) for src, _ in CATEGORIES], "column string")
    return (cols.join(sizes, "column", "left")
            .select("column", F.coalesce(F.col("values"), F.lit(0)).cast("bigint").alias("values"))
            .withColumn("fits", F.col("values") <= F.lit(max_bins - 1)))


def category_index(freq: DataFrame) -> DataFrame:
    """(column, value, index): 0, 1, ... by descending count, ties by value; null gets the next index."""
    order = Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value").asc())
    ranked = freq.withColumn("index", (F.row_number().over(order) - 1).cast("int")).select("column", "value", "index")
    # A column without any value has a row for null too.
    unknown = vocabulary_sizes(freq).select("column", F.lit(None).cast("string").alias("value"),
                                            F.col("values").cast("int").alias("index"))
    return ranked.unionByName(unknown)


def commonest_values(freq: DataFrame, max_bins: int = MAX_BINS) -> DataFrame:
    """Frequencies of each column's commonest values, as many as the tree can bin.

    All others then share the index of null and unseen values. Each task keeps only its own commonest values, so columns of
    free text are no larger than others from here on.
    """
    order = F.col("count").desc(), F.col("value").asc()
    kept = [freq.where(F.col("column") == F.lit(src)).orderBy(*order).limit(max_bins - 1) for src, _ in CATEGORIES]
    return reduce(DataFrame.unionByName, kept)


def check_vocabulary(sizes: DataFrame, max_bins: int = MAX_BINS) -> None:
    """Fail with a clear message when a column has too many values for the tree."""
    too_big = [(r["column"], r["values"]) for r in sizes.where(~F.col("fits")).collect()]
    if too_big:
        detail = ", ".join(f"{c} has {n}" for c, n in too_big)
        raise VocabularyTooLarge(
            f"categorical columns exceed {max_bins - 1} distinct values ({detail}); "
            f"keep only the commonest values, raise max_bins or drop the column before training")


def indexer_from_frequencies(freq: DataFrame, max_bins: int = MAX_BINS) -> PipelineModel:
    """String indexers (one per column) whose labels follow :func:`category_index` order.

    Call only after :func:`check_vocabulary`: the labels collected here are at
    most ``max_bins - 1`` per column. One single-column indexer per column is
    used because each keeps its own index for null and unseen values.
    """
    ranked = category_index(freq).where(F.col("value").isNotNull())
    labels: dict[str, list[tuple[int, str]]] = {src: [] for src, _ in CATEGORIES}
    for r in ranked.collect():
        labels[r["column"]].append((r["index"], r["value"]))
    return PipelineModel(stages=[
        StringIndexerModel.from_labels([v for _, v in sorted(labels[src])], inputCol=dst,
                                       outputCol=INDEX_COLUMNS[dst], handleInvalid="keep")
        for src, dst in CATEGORIES])


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURES, outputCol="features")


def feature_rows(rows: DataFrame, indexer: PipelineModel) -> DataFrame:
    """Calendar parts and category indexes of rows with a time."""
    return indexer.transform(with_calendar(rows))


def split(usable: DataFrame, weights=SPLIT, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Random split; each row goes to train with its share of ``weights``, independently.

    A hash of the row, its number among identical rows and the seed decides, so the same rows go to
    train however the input is partitioned.
    """
    copies = F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy")
    draw = F.pmod(F.xxhash64(F.lit(seed), *usable.columns, "_copy"), F.lit(1 << 40)) / float(1 << 40)
    drawn = (usable.groupBy(*usable.columns).agg(F.count(F.lit(1)).alias("_copies"))
             .select(*usable.columns, copies).withColumn("_draw", draw))
    to_train = F.col("_draw") < weights[0] / sum(weights)
    return drawn.where(to_train).select(*usable.columns), drawn.where(~to_train).select(*usable.columns)


def fit(train: DataFrame, indexer: PipelineModel, max_depth: int = MAX_DEPTH, max_bins: int = MAX_BINS,
        seed: int = SEED) -> PipelineModel:
    """Fit the tree on ``train`` and return the whole pipeline (indexer, assembler, tree)."""
    features = assembler().transform(feature_rows(train, indexer))
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="label_d", predictionCol="prediction",
                                  maxDepth=max_depth, maxBins=max_bins, impurity="gini", seed=seed)
    tree_model = tree.fit(features.withColumn("label_d", F.col("label").cast("double")))
    return PipelineModel(stages=[*indexer.stages, assembler(), tree_model])


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``prediction`` (0/1 as int) to rows with event_type, location, severity, details, event_time."""
    scored = model.transform(with_calendar(rows))
    return scored.withColumn("prediction", F.col("prediction").cast("int"))


def accuracy(model: PipelineModel, validation: DataFrame) -> DataFrame:
    """validation_rows, accuracy and majority_rate of the model on labelled rows."""
    scored = predict(model, validation)
    n = F.count(F.lit(1))
    return scored.agg(
        n.alias("validation_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.greatest(F.avg((F.col("label") == 1).cast("double")),
                   F.avg((F.col("label") != 1).cast("double"))).alias("majority_rate"))


def hits(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """test_rows, anomalies, flagged and hits (rows that are both) of the model on labelled rows."""
    anomalous, flagged = F.col("label") == 1, F.col("prediction") == 1
    return predict(model, labelled).agg(
        F.count(F.lit(1)).alias("test_rows"),
        *[F.count_if(c).alias(n) for c, n in ((anomalous, "anomalies"), (flagged, "flagged"), (anomalous & flagged, "hits"))])


def score_events(model: PipelineModel, events: DataFrame) -> DataFrame:
    """(id, is_anomaly) for every event with a time."""
    timed = events.where(F.col("event_time").isNotNull()).select(
        "id", "event_type", "location", "severity", "details", "event_time")
    return predict(model, timed).select("id", F.col("prediction").alias("is_anomaly"))


def feature_drift(events: DataFrame, usable: DataFrame) -> DataFrame:
    """How far each day's events are from the training rows: (day, feature, events, distance).

    ``distance`` is half the sum, over all values of a feature, of the difference between a value's share of the day and
    of training: 0 for equal shares, 1 for no value in common, null without training rows. Null and values that
    training never saw count as one value, as the model treats them.
    """
    features = [*[dst for _, dst in CATEGORIES], "hour"]

    def counts(rows: DataFrame, *keys: str) -> DataFrame:
        rows = rows.withColumn("hour", F.hour("event_time").cast("string"))
        pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features]))
        return rows.select(*keys, pairs.alias("p")).select(*keys, "p.*").groupBy(*keys, "feature", "value").agg(F.count(F.lit(1)).alias("n"))

    def shares(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.withColumn("all", F.sum("n").over(Window.partitionBy(*keys))).withColumn("share", F.col("n") / F.col("all"))

    trained = shares(counts(usable), "feature").select("feature", F.col("value").alias("known"), F.col("share").alias("expected"))
    daily = counts(events.where(F.col("event_time").isNotNull()).withColumn("day", F.col("event_time").cast("date")), "day")
    seen = daily.join(trained.drop("expected").withColumnRenamed("feature", "of"),
                      (F.col("feature") == F.col("of")) & (F.col("value") == F.col("known")), "left")
    days = shares(seen.groupBy("day", "feature", F.col("known").alias("value")).agg(F.sum("n").alias("n")), "day", "feature")
    both = days.join(trained.withColumnRenamed("feature", "of"),
                     (F.col("feature") == F.col("of")) & F.col("value").eqNullSafe(F.col("known")), "left")
    expected = F.coalesce("expected", F.lit(0.0))
    # What the day's values leave of training is the share of the values that the day lacks.
    distance = (F.sum(F.abs(F.col("share") - expected)) + F.greatest(1 - F.sum(expected), F.lit(0.0))) / 2
    return both.groupBy("day", "feature").agg(F.sum("n").cast("bigint").alias("events"), distance.alias("distance")).withColumn(
        "distance", F.when(F.lit(not usable.isEmpty()), F.least("distance", F.lit(1.0))))


def unseen_values(events: DataFrame, freq: DataFrame) -> DataFrame:
    """(column, value, events): stored category values never seen in usable training rows."""
    pairs = F.array(*[F.struct(F.lit(dst).alias("column"), F.col(dst).alias("value")) for _, dst in CATEGORIES])
    stored = (events.select(F.explode(pairs).alias("p")).select("p.column", "p.value")
              .where(F.col("value").isNotNull())
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("events")))
    names = {src: dst for src, dst in CATEGORIES}
    seen = freq.select(F.coalesce(*[F.when(F.col("column") == F.lit(s), F.lit(d)) for s, d in names.items()])
                       .alias("column"), "value")
    return stored.join(seen, ["column", "value"], "left_anti")
