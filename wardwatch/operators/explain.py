"""The detector's decision tree as readable rules.

Each leaf of the tree is a rule. Its conditions are the splits on the way to it, brought together per feature: the
values that a category may have, and the range of a calendar part.
"""
from __future__ import annotations

import math
from dataclasses import dataclass, field, replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions.calendar import CALENDAR_COLUMNS, with_calendar
from wardwatch.operators.anomaly import CATEGORIES

LISTS = {"event_type": "event_types", "location": "locations", "severity": "severities", "details": "details"}
RULE_SCHEMA = ", ".join(["rule int", "is_anomaly int", *[f"{LISTS[c]} array<string>" for _, c in CATEGORIES],
                         *[f"{c}_{end} int" for c in CALENDAR_COLUMNS for end in ("from", "to")]])


@dataclass(frozen=True)
class Conditions:
    """Allowed category indexes by feature number, and inclusive bounds of the calendar features."""
    allowed: dict[int, frozenset[int]]
    lower: dict[int, int] = field(default_factory=dict)
    upper: dict[int, int] = field(default_factory=dict)

    def side(self, split, left: bool) -> Conditions:
        """The conditions of a branch of ``split``."""
        feature = split.featureIndex()
        if feature in self.allowed:
            chosen = {int(c) for c in (split.leftCategories() if left else split.rightCategories())}
            return replace(self, allowed=self.allowed | {feature: self.allowed[feature] & chosen})
        # Calendar parts are whole numbers: up to the threshold on the left, above it on the right.
        edge = math.floor(split.threshold())
        if left:
            return replace(self, upper=self.upper | {feature: min(edge, self.upper.get(feature, edge))})
        return replace(self, lower=self.lower | {feature: max(edge + 1, self.lower.get(feature, edge + 1))})


def _leaves(node, conditions: Conditions) -> list[tuple[int, Conditions]]:
    """Each leaf below ``node`` from left to right: what it predicts, and its conditions."""
    if node.subtreeDepth() == 0:
        return [(int(node.prediction()), conditions)]
    return (_leaves(node.leftChild(), conditions.side(node.split(), True))
            + _leaves(node.rightChild(), conditions.side(node.split(), False)))


def _tree(model: PipelineModel) -> DecisionTreeClassificationModel:
    return next(s for s in model.stages if isinstance(s, DecisionTreeClassificationModel))


def rules(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per leaf, numbered from 1, with the class it predicts and its conditions.

    A null list or bound sets no condition. Null in a list stands for null and for all values that the model doesn't know.
    """
    labels = {s.getInputCol(): s.labels for s in model.stages if hasattr(s, "labels")}
    values = [[*labels[column], None] for _, column in CATEGORIES]
    everything = Conditions({i: frozenset(range(len(v))) for i, v in enumerate(values)})
    rows = []
    for number, (prediction, found) in enumerate(_leaves(_tree(model)._java_obj.rootNode(), everything), 1):
        lists = [None if found.allowed[i] == everything.allowed[i] else [v[k] for k in sorted(found.allowed[i])]
                 for i, v in enumerate(values)]
        bounds = [end.get(len(values) + i) for i in range(len(CALENDAR_COLUMNS)) for end in (found.lower, found.upper)]
        rows.append((number, prediction, *lists, *bounds))
    return spark.createDataFrame(rows, RULE_SCHEMA)


def matched_rules(model: PipelineModel, events: DataFrame) -> DataFrame:
    """(id, rule, is_anomaly): the one rule that each event with a time meets."""
    timed = with_calendar(events.where(F.col("event_time").isNotNull()))
    scored = model.transform(timed, {_tree(model).leafCol: "leaf"})
    return scored.select("id", (F.col("leaf") + 1).cast("int").alias("rule"), F.col("prediction").cast("int").alias("is_anomaly"))
