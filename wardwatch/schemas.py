"""Schemas, topic names, storage limits and the default city table."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Output topics of the ingest router: three event types and three severities.
# An event goes to the topic named by its EventType and to the one named by its
# Severity; the same six names are matched against both fields.
TOPICS = ("hospital_admission", "emergency_incident", "vaccination", "low", "medium", "high")

# Column limits of the stored event table (characters).
EVENT_TYPE_MAX = 50
SEVERITY_MAX = 20
LOCATION_MAX = 100

# Reject reasons of the event table, in the order they are tested.
REJECT_REASONS = ("invalid_field", "missing_event_type", "missing_severity",
                  "event_type_too_long", "severity_too_long", "location_too_long")

# Keys of the four event fields in the wire format (case-sensitive).
WIRE_FIELDS = (("EventType", "event_type"), ("Severity", "severity"),
               ("Details", "details"), ("Location", "location"))

MESSAGE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("message_time", T.TimestampNTZType(), True),
    T.StructField("value", T.BinaryType(), True),
])

EVENT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("event_type", T.StringType(), False),
    T.StructField("severity", T.StringType(), False),
    T.StructField("details", T.StringType(), True),
    T.StructField("location", T.StringType(), True),
    T.StructField("event_time", T.TimestampNTZType(), True),
])

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

PREDICTION_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("is_anomaly", T.IntegerType(), True),
])

TRAINING_SCHEMA = T.StructType([
    T.StructField("EventType", T.StringType(), True),
    T.StructField("Location", T.StringType(), True),
    T.StructField("Severity", T.StringType(), True),
    T.StructField("Details", T.StringType(), True),
    T.StructField("Timestamp", T.StringType(), True),
    T.StructField("Is_Anomaly", T.IntegerType(), True),
])

CITY_SCHEMA = T.StructType([
    T.StructField("location", T.StringType(), False),
    T.StructField("lat", T.DoubleType(), False),
    T.StructField("lon", T.DoubleType(), False),
])

# The dashboard's built-in city coordinates (name, latitude, longitude), used
# when no city table is supplied.
DEFAULT_CITIES = [
    ("Los Angeles", 34.0522, -118.2437),
    ("Berlin", 52.5200, 13.4050),
    ("London", 51.5074, -0.1278),
    ("Paris", 48.8566, 2.3522),
    ("New York", 40.7128, -74.0060),
    ("Boston", 42.3601, -71.0589),
]


def default_cities(spark: SparkSession) -> DataFrame:
    """The built-in six-city dimension as a DataFrame."""
    return spark.createDataFrame(DEFAULT_CITIES, CITY_SCHEMA)
