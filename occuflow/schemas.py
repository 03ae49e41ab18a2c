"""Declared schemas, topic names and column orders.

Nothing is inferred at run time: every message and file is decoded against
the shapes declared here.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Topic names of the four sensor feeds, and the published outputs.
CO2_TOPIC = "carbonsense"
HUMIDITY_TOPIC = "moisturemate"
LIGHT_TOPIC = "luxmeter"
THERMO_TOPIC = "smart_thermo"
FRAME_TOPIC = "transformed_dataframe"
PREDICTION_TOPIC = "predicted_data"
SENSOR_TOPICS = (CO2_TOPIC, HUMIDITY_TOPIC, LIGHT_TOPIC, THERMO_TOPIC)

# Feed names used in reports, keyed by topic.
FEED_OF_TOPIC = {
    CO2_TOPIC: "co2",
    HUMIDITY_TOPIC: "humidity",
    LIGHT_TOPIC: "light",
    THERMO_TOPIC: "temperature",
}

# Wire time format of readings: zone-less, whole seconds, read as UTC.
WIRE_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
WIRE_TS_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"

# Content type the push proxy accepts for JSON records.
PUSH_CONTENT_TYPE = "application/vnd.kafka.json.v2+json"

# Column order of a validated frame row, after the site id.
FRAME_COLUMNS = (
    "timestamp",
    "room_id",
    "temperature",
    "humidity",
    "light_level",
    "co2",
    "humidity_ratio",
)
MEASURES = ("temperature", "humidity", "light_level", "co2", "humidity_ratio")

# Feature order a fitted occupancy model is trained and scored with.
FEATURES = ("temperature", "humidity", "light_level", "co2", "humidity_ratio")

# Topic-log layout (the columns of a Kafka source or sink).
TOPIC_LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# One decoded reading; each feed fills its own measures and leaves the rest null.
READING_TYPE = T.StructType(
    [
        T.StructField("element_no", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("room_id", T.StringType()),
        T.StructField("co2", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("humidity_ratio", T.DoubleType()),
        T.StructField("light_level", T.DoubleType()),
        T.StructField("temperature_f", T.DoubleType()),
    ]
)

PREDICTION_COLUMNS = ("site_id",) + FRAME_COLUMNS + ("occupancy",)

THERMO_ROW_COLUMNS = (
    "path",
    "site_code",
    "controller",
    "file_minute",
    "line_no",
    "timestamp",
    "room_id",
    "temperature",
)
