"""Lake jobs: raw archive, batch backfill and SQL over the lake."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from phredflow.operators import qc
from phredflow.operators.qc import qc_text_transform
from phredflow.plans.reads import QC_READS_SQL, SCORED_MESSAGES_SQL, bus, lake_rows, utf8_text_sql
from phredflow.schemas import LAKE_PARTITIONS, MESSAGE_KEY
from phredflow.sources import lake
from phredflow.session import run_folder


def raw_archive(spark: SparkSession, tables_dir: str):
    """Archive every distinct raw payload by date, before the gate; return the archive."""
    path = f"{run_folder(spark, 'raw_archive')}/archive"
    lake.write_raw_archive(lake.raw_archive_rows(bus(spark, tables_dir)), path)
    return lake.read_raw_archive(spark, path)


def lake_backfill(spark: SparkSession, tables_dir: str):
    """Archive the bus export, rerun the QC transform over the archive into a lake of its own."""
    folder = run_folder(spark, "lake_backfill")
    lake.write_raw_archive(lake.raw_archive_rows(bus(spark, tables_dir)), f"{folder}/archive")
    archived = lake.read_raw_archive(spark, f"{folder}/archive")
    lake.write_lake(qc_text_transform(archived), f"{folder}/lake")
    return lake.read_lake(spark, f"{folder}/lake")


def lake_sql(spark: SparkSession, tables_dir: str, start_date: str = "2026-03-09", end_date: str = "2026-03-15", path: str | None = None):
    """Count reads and average their quality per label over a date range, in SQL.

    Reads the lake at `path`; without one, a lake is first written from the tables. For
    other statements over a lake see `phredflow.sources.lake.query_lake`.
    """
    if path is None:
        path = f"{run_folder(spark, 'lake_sql')}/lake"
        lake.write_lake(lake_rows(spark, tables_dir), path)
    return lake.lake_label_summary(spark, path, start_date, end_date)


def lake_size_report(spark: SparkSession, tables_dir: str):
    """Write the lake, then set its Parquet bytes per partition against the FASTQ bytes of its reads.

    The FASTQ side is the payload size of every distinct message that passes the
    gate, counted in the partition its lake row lands in; the Parquet side is the
    size of the data files written there. A ratio below one is the storage saving.
    """
    path = f"{run_folder(spark, 'lake_size_report')}/lake"
    lake.write_lake(lake_rows(spark, tables_dir), path)
    payloads = (
        qc.quality_gate(qc.scored_messages(bus(spark, tables_dir)))
        .select(*MESSAGE_KEY, *LAKE_PARTITIONS, F.octet_length("value").alias("payload_bytes"))
        .dropDuplicates(MESSAGE_KEY)
    )
    return lake.size_report(payloads, lake.lake_file_sizes(spark, path))


# Reference SQL (DuckDB dialect) stating what the lake jobs return, over the input
# tables registered as views under their own names. Tests compare the jobs with it.
RAW_ARCHIVE_SQL = f"""
SELECT topic, "partition", "offset", any_value("timestamp") AS "timestamp", any_value("key") AS message_key,
       any_value({utf8_text_sql("value")}) AS raw_fastq,
       CAST(timezone('UTC', any_value("timestamp")) AS DATE) AS archive_date
FROM read_messages GROUP BY topic, "partition", "offset"
"""

LAKE_BACKFILL_SQL = QC_READS_SQL

LAKE_SQL_SQL = (
    SCORED_MESSAGES_SQL
    + """SELECT mutation_detected, count(*) AS n_reads, avg(quality_score) AS mean_quality
FROM lake WHERE processing_date BETWEEN DATE '2026-03-09' AND DATE '2026-03-15'
GROUP BY mutation_detected"""
)
