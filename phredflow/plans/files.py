"""Jobs over landed FASTQ files: ingest, quarantine, QC and publishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phredflow import schemas, tables
from phredflow.operators.qc import classify_reads, quality_gate, score_reads
from phredflow.functions import utc_date
from phredflow.sources import fastq_files
from phredflow.sources.bus import publish, publish_rows
from phredflow.session import run_folder

FILE_QC_COLUMNS = [
    "path",
    "record_no",
    "timestamp",
    "read_id",
    "dna_sequence",
    "quality_string",
    "quality_score",
    "mutation_detected",
    "processing_date",
]


def landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files, one row per path."""
    files = spark.read.schema(schemas.LANDED_FILE).parquet(tables.table_path(tables_dir, tables.FASTQ_FILES))
    return files.dropDuplicates(["path"])


def fastq_file_ingest(spark, tables_dir):
    """Records of the landed files; incomplete tails go to a quarantine table beside them."""
    folder = run_folder(spark, "fastq_file_ingest")
    lined = fastq_files.file_lines(landed(spark, tables_dir))
    lined.write.parquet(f"{folder}/lines")
    lined = spark.read.parquet(f"{folder}/lines")
    fastq_files.rejects_from_lines(lined).write.parquet(f"{folder}/quarantine")
    return fastq_files.records_from_lines(lined)


def fastq_file_rejects(spark, tables_dir):
    path = f"{run_folder(spark, 'fastq_file_rejects')}/quarantine"
    fastq_files.fastq_rejects(landed(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def file_qc_rows(records: DataFrame) -> DataFrame:
    """Score, gate, label and date file records; the file's landing time is the timestamp."""
    rows = quality_gate(score_reads(records.withColumnRenamed("modificationTime", "timestamp")))
    return classify_reads(rows).withColumn("processing_date", utc_date(F.col("timestamp"))).select(*FILE_QC_COLUMNS)


def fastq_file_qc(spark, tables_dir):
    path = f"{run_folder(spark, 'fastq_file_qc')}/lake"
    rows = file_qc_rows(fastq_files.fastq_records(landed(spark, tables_dir), keep=["modificationTime"]))
    (
        rows.hint("rebalance", *schemas.LAKE_PARTITIONS)
        .write.partitionBy(*schemas.LAKE_PARTITIONS)
        .parquet(path)
    )
    return spark.read.schema(rows.schema).parquet(path).select(*FILE_QC_COLUMNS)


def fastq_publish(spark, tables_dir, servers: str | None = None, topic: str | None = None):
    """Four-line messages, one per file record, published to a bus topic or written as text.

    Without `servers`, the messages go to an outbox of FASTQ text files. Either way they
    are kept in a table first, so what is sent and what is returned are the same.
    """
    folder = run_folder(spark, "fastq_publish")
    records = publish_rows(fastq_files.fastq_records(landed(spark, tables_dir)), ["path", "record_no"])
    records.write.parquet(f"{folder}/messages")
    messages = spark.read.schema(records.schema).parquet(f"{folder}/messages")
    if servers:
        publish(messages, servers, topic)
    else:
        messages.select(F.col("value").cast("string")).write.text(f"{folder}/outbox")
    return messages.select("path", "record_no", "value")

