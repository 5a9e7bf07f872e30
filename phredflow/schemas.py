"""Declared schemas of the inputs and stored tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Record envelope of the message bus (the Kafka source's fixed schema).
ENVELOPE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Landed files, as the binaryFile source delivers them.
LANDED_FILE = StructType(
    [
        StructField("path", StringType()),
        StructField("modificationTime", TimestampType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
    ]
)

# One stored cell version of the keyed serving table.
SERVING_CELL = StructType(
    [
        StructField("row_key", BinaryType()),
        StructField("family", StringType()),
        StructField("qualifier", StringType()),
        StructField("version", LongType()),
        StructField("value", BinaryType()),
    ]
)

READ_MANIFEST = StructType(
    [StructField("read_id", StringType()), StructField("patient_id", LongType())]
)

MOTIF_PANELS = StructType(
    [
        StructField("panel_id", LongType()),
        StructField("panel_name", StringType()),
        StructField("priority", IntegerType()),
        StructField("label", StringType()),
        StructField("motif", StringType()),
        StructField("active", BooleanType()),
    ]
)

# Identity of a bus message.
MESSAGE_KEY = ["topic", "partition", "offset"]

# Columns of a processed read, in lake order.
LAKE_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "timestamp",
    "read_id",
    "dna_sequence",
    "quality_string",
    "quality_score",
    "mutation_detected",
    "processing_date",
]

LAKE_PARTITIONS = ["processing_date", "mutation_detected"]

LAKE = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("read_id", StringType()),
        StructField("dna_sequence", StringType()),
        StructField("quality_string", StringType()),
        StructField("quality_score", DoubleType()),
        StructField("mutation_detected", StringType()),
        StructField("processing_date", DateType()),
    ]
)

SERVING_COLUMNS = ["read_id", "mutation", "quality", "date"]
