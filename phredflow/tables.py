"""Access to the input tables of a folder holding one Parquet table per name."""

from pyspark.sql import DataFrame, SparkSession

from phredflow import schemas

READ_MESSAGES = "read_messages"
FASTQ_FILES = "fastq_files"
SERVING_CELLS = "serving_cells"
READ_MANIFEST = "read_manifest"
MOTIF_PANELS = "motif_panels"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_glob(tables_dir: str, name: str) -> str:
    """File-stream path for a table; a glob also matches a table stored as one file."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def bus_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.ENVELOPE).parquet(table_path(tables_dir, READ_MESSAGES))
