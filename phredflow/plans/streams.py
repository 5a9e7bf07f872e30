"""Streaming jobs run to completion over the bus export and landed-file table.

Each job replays its input table as a file stream with the availableNow trigger,
so every micro-batch, checkpoint and sink is the one a continuous deployment
uses; the result is read back from the sink once the queries finish.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phredflow import schemas, tables
from phredflow.schemas import LAKE_COLUMNS, MESSAGE_KEY
from phredflow.session import run_folder
from phredflow.sources import bus, fastq_files, lake
from phredflow.sources.serving_store import ServingTable
from phredflow.streaming import alerts, queries
from phredflow.operators import bus_order
from phredflow.operators.qc import qc_transform
from phredflow.plans.reads import HEADER_TAP_SQL, QC_READS_SQL, SCORED_MESSAGES_SQL, scored
from phredflow.plans.serving import SERVING_REBUILD_SQL

ONCE = {"availableNow": True}


def bus_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bus.export_stream(spark, tables.stream_glob(tables_dir, tables.READ_MESSAGES))


def _run_read_qc(spark, tables_dir, job, max_files_per_trigger=None):
    folder = run_folder(spark, job)
    table = ServingTable(f"{folder}/serving")
    running = queries.start_read_qc(
        bus.export_stream(spark, tables.stream_glob(tables_dir, tables.READ_MESSAGES), max_files_per_trigger),
        f"{folder}/lake", f"{folder}/lake_checkpoint", table, trigger=ONCE, dedupe_export=True,
        # A batch of few files is small, and a replay has many: each then takes one round of tasks.
        tasks=spark.sparkContext.defaultParallelism if max_files_per_trigger else None,
    )
    queries.await_queries(spark, running)
    return folder, table, running


def read_qc_stream(spark, tables_dir):
    """The main streaming job; returns the lake it appended (the serving table sits beside it)."""
    folder, _, _ = _run_read_qc(spark, tables_dir, "read_qc_stream")
    return lake.read_lake(spark, f"{folder}/lake")


def lake_append(spark, tables_dir):
    folder = run_folder(spark, "lake_append")
    reads = bus.dedupe_export_copies(qc_transform(bus_records(spark, tables_dir)))
    lake.start_lake_stream(reads, f"{folder}/lake", f"{folder}/checkpoint", ONCE).awaitTermination()
    return lake.read_lake(spark, f"{folder}/lake")


def serving_upsert(spark, tables_dir):
    folder = run_folder(spark, "serving_upsert")
    table = ServingTable(f"{folder}/serving")
    table.start(qc_transform(bus_records(spark, tables_dir)), ONCE).awaitTermination()
    return table.read(spark)


def serving_compaction(spark, tables_dir):
    """Keep the serving table current, fold its upsert batches into a snapshot, read it back."""
    folder = run_folder(spark, "serving_compaction")
    table = ServingTable(f"{folder}/serving")
    table.start(qc_transform(bus_records(spark, tables_dir)), ONCE).awaitTermination()
    table.compact(spark)
    return table.read(spark)


def dual_sink_fanout(spark, tables_dir):
    """Row counts of both sinks after one run of the two-sink QC job."""
    folder, table, _ = _run_read_qc(spark, tables_dir, "dual_sink_fanout")
    lake_n = lake.read_lake(spark, f"{folder}/lake").agg(F.count(F.lit(1)).alias("n_rows"))
    serving_n = table.read(spark).agg(F.count(F.lit(1)).alias("n_rows"))
    return lake_n.select(F.lit("lake").alias("sink"), "n_rows").unionByName(
        serving_n.select(F.lit("serving").alias("sink"), "n_rows")
    )


def stream_batch_latency(spark, tables_dir, max_files_per_trigger=1):
    """Per micro-batch input rows, rates and durations of both sinks of the main job.

    Runs the read QC stream over the bus export, at most `max_files_per_trigger`
    export files per batch, and reports the progress each sink's query recorded:
    the figures that show whether batches keep up with arrivals.
    """
    log = queries.BatchLog(spark)
    _, _, running = _run_read_qc(spark, tables_dir, "stream_batch_latency", max_files_per_trigger)
    return log.report(dict(zip(("lake", "serving"), running)))


def stream_source(spark, tables_dir):
    """Bus records as delivered, envelope unchanged, landed in a table."""
    folder = run_folder(spark, "stream_source")
    records = bus.dedupe_export_copies(bus_records(spark, tables_dir))
    queries.start_table_sink(records, f"{folder}/records", f"{folder}/checkpoint", ONCE).awaitTermination()
    return spark.read.schema(schemas.ENVELOPE).parquet(f"{folder}/records")


def stream_header_tap(spark, tables_dir):
    folder = run_folder(spark, "stream_header_tap")
    tap = queries.header_tap(bus_records(spark, tables_dir))
    queries.start_table_sink(tap, f"{folder}/tap", f"{folder}/checkpoint", ONCE).awaitTermination()
    # The tap keeps no state; copies in the export go when its table is read.
    return spark.read.schema(tap.schema).parquet(f"{folder}/tap").select(*MESSAGE_KEY, "timestamp", "read_id").dropDuplicates(MESSAGE_KEY)


def _windowed(spark, tables_dir, job, build):
    folder = run_folder(spark, job)
    out = build(bus_records(spark, tables_dir))
    queries.start_table_sink(out, f"{folder}/out", f"{folder}/checkpoint", ONCE).awaitTermination()
    return spark.read.schema(out.schema).parquet(f"{folder}/out")


def live_metrics(spark, tables_dir):
    return _windowed(spark, tables_dir, "live_metrics", queries.live_metrics)


def anomaly_alerts(spark, tables_dir):
    return _windowed(
        spark, tables_dir, "anomaly_alerts", lambda s: queries.anomaly_alerts(queries.live_metrics(s))
    )


def live_mutation_counts(spark, tables_dir):
    return _windowed(spark, tables_dir, "live_mutation_counts", queries.live_mutation_counts)


def patient_finding_alerts(spark, tables_dir, min_reads=alerts.DEFAULT_MIN_READS):
    """Alerts raised while the bus export is replayed, one per patient and finding, read back from their table."""
    folder = run_folder(spark, "patient_finding_alerts")
    manifest = tables.read(spark, tables_dir, tables.READ_MANIFEST)
    raised = alerts.patient_finding_alerts(qc_transform(bus_records(spark, tables_dir)), manifest, min_reads)
    queries.start_table_sink(raised, f"{folder}/alerts", f"{folder}/checkpoint", ONCE).awaitTermination()
    return spark.read.schema(alerts.ALERT_SCHEMA).parquet(f"{folder}/alerts")


def late_row_drops(spark, tables_dir):
    """Messages that the daily metrics drop when input arrives day by day, with the metrics of all others beside them.

    Both are written as tables: `dropped`, which is returned, and `metrics`, windows still open included.
    """
    folder = run_folder(spark, "late_row_drops")
    bus_order.late_row_drops(tables.bus_messages(spark, tables_dir)).write.parquet(f"{folder}/dropped")
    dropped = spark.read.parquet(f"{folder}/dropped")
    counted = scored(spark, tables_dir).join(dropped.select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti")
    queries.window_metrics(counted.withColumn("w", F.window("timestamp", queries.DAY))).write.parquet(f"{folder}/metrics")
    return dropped


def fastq_file_stream(spark, tables_dir):
    """Landed files streamed once each into records, incomplete tails quarantined."""
    folder = run_folder(spark, "fastq_file_stream")
    files = spark.readStream.schema(schemas.LANDED_FILE).parquet(tables.stream_glob(tables_dir, tables.FASTQ_FILES))
    running = queries.start_file_ingest(files, f"{folder}/records", f"{folder}/quarantine", f"{folder}/checkpoint", ONCE)
    queries.await_queries(spark, running)
    return spark.read.schema(fastq_files.RECORD_SCHEMA).parquet(f"{folder}/records").select("path", "record_no", "read_id", "dna_sequence", "quality_string")


__all__ = [
    "LAKE_COLUMNS",
    "anomaly_alerts",
    "dual_sink_fanout",
    "fastq_file_stream",
    "lake_append",
    "live_metrics",
    "live_mutation_counts",
    "read_qc_stream",
    "serving_compaction",
    "serving_upsert",
    "stream_batch_latency",
    "stream_header_tap",
    "stream_source",
]


# Reference SQL (DuckDB dialect) stating what the streaming jobs leave behind once
# the whole input is consumed, over the input tables registered as views under
# their own names. Windowed results are stated for the input read as one batch:
# only windows ending at or before the greatest timestamp minus the one-hour delay
# are closed. Tests compare the jobs with it.
READ_QC_STREAM_SQL = QC_READS_SQL

LAKE_APPEND_SQL = QC_READS_SQL

SERVING_UPSERT_SQL = SERVING_REBUILD_SQL

SERVING_COMPACTION_SQL = SERVING_REBUILD_SQL

STREAM_SOURCE_SQL = (
    'SELECT DISTINCT "key", value, topic, "partition", "offset", "timestamp", "timestampType" FROM read_messages'
)

STREAM_HEADER_TAP_SQL = HEADER_TAP_SQL

DUAL_SINK_FANOUT_SQL = (
    SCORED_MESSAGES_SQL + "SELECT 'lake' AS sink, count(*) AS n_rows FROM lake "
    "UNION ALL SELECT 'serving' AS sink, count(DISTINCT read_id) AS n_rows FROM lake"
)

_CLOSED_WINDOWS_SQL_CTE = """, windowed AS (
    SELECT *, date_trunc('day', timezone('UTC', "timestamp")) AS window_start FROM scored
), closed AS (
    SELECT * FROM windowed
    WHERE window_start + INTERVAL 1 DAY
          <= (SELECT timezone('UTC', max("timestamp")) - INTERVAL 1 HOUR FROM msg)
), metrics AS (
    SELECT window_start, window_start + INTERVAL 1 DAY AS window_end, count(*) AS n_reads,
           count(*) FILTER (WHERE quality_score < 30) AS n_rejected,
           count(*) FILTER (WHERE quality_score >= 30 AND mutation_detected <> 'NONE') AS n_pathogenic,
           avg(quality_score) FILTER (WHERE quality_score >= 30) AS mean_quality
    FROM closed GROUP BY window_start
)
"""

LIVE_METRICS_SQL = SCORED_MESSAGES_SQL + _CLOSED_WINDOWS_SQL_CTE + "SELECT * FROM metrics"

ANOMALY_ALERTS_SQL = (
    SCORED_MESSAGES_SQL + _CLOSED_WINDOWS_SQL_CTE + "SELECT window_start, n_reads, n_rejected / n_reads AS reject_rate "
    "FROM metrics WHERE n_reads >= 20 AND n_rejected / n_reads > 0.2"
)

LIVE_MUTATION_COUNTS_SQL = (
    SCORED_MESSAGES_SQL + _CLOSED_WINDOWS_SQL_CTE + "SELECT window_start, mutation_detected, count(*) AS n_reads "
    "FROM closed WHERE quality_score >= 30 GROUP BY window_start, mutation_detected"
)

# Pairs of patient and finding that enough distinct reads carry; each is alerted at the third read.
PATIENT_FINDING_ALERTS_SQL = (
    SCORED_MESSAGES_SQL
    + """SELECT m.patient_id, l.mutation_detected, 3 AS n_reads
FROM lake l JOIN read_manifest m ON m.read_id = l.read_id
WHERE l.mutation_detected <> 'NONE' AND m.patient_id IS NOT NULL
GROUP BY m.patient_id, l.mutation_detected HAVING count(DISTINCT l.read_id) >= 3"""
)

LATE_ROW_DROPS_SQL = """
WITH msg AS (
    SELECT topic, "partition", "offset", any_value("timestamp") AS "timestamp"
    FROM read_messages GROUP BY topic, "partition", "offset"
), arrived AS (
    SELECT *, date_trunc('day', timezone('UTC', "timestamp")) AS day,
           CAST(timezone('UTC', max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset")) AS DATE) AS batch_date
    FROM msg
), watermarks AS (
    SELECT batch_date, max(max(timezone('UTC', "timestamp"))) OVER (
               ORDER BY batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 HOUR AS watermark
    FROM arrived GROUP BY batch_date
)
SELECT topic, "partition", "offset", "timestamp", day AS window_start, batch_date
FROM arrived JOIN watermarks USING (batch_date) WHERE day + INTERVAL 1 DAY <= watermark
"""
