"""Streaming queries over bus records and landed files.

Every sink has its own checkpoint. Stateless queries keep late rows (they land
under their own date); windowed queries use a watermark on record time and
append mode, so each window is emitted once, after it closes.
"""

import threading
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from phredflow.functions import first_line
from phredflow.operators.qc import decode_payload, qc_transform, scored_messages
from phredflow.panel import DEFAULT_MIN_QUALITY, DEFAULT_PANEL, NO_MATCH
from phredflow.schemas import MESSAGE_KEY
from phredflow.session import shuffle_partitions
from phredflow.sources.fastq_files import file_lines, records_from_lines, rejects_from_lines

DAY = "1 day"
HOUR = "1 hour"


def start_table_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                     mode: str = "append", partition_by: list[str] | None = None, name: str | None = None):
    """Write a stream to a Parquet table with its own checkpoint."""
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.outputMode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def await_queries(spark: SparkSession, queries: list, finite: bool = True) -> None:
    """Wait for the queries: all of them for a finite run, else until any one ends.

    A long-running job stops when either sink's query ends (failure included);
    a finite run (availableNow) must see both sinks complete before they are read.
    Only these queries count, whatever else the session runs or ran. If one fails,
    the others are stopped and its error is raised.
    """
    ended = all if finite else any
    try:
        while not ended([not q.isActive for q in queries]):
            for q in queries:
                if q.isActive:
                    q.awaitTermination(1)
                elif q.exception() is not None:
                    raise q.exception()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def header_tap(records: DataFrame) -> DataFrame:
    """First line of every message before any gate; stateless, nothing dropped."""
    decoded = decode_payload(records)
    return decoded.select(*MESSAGE_KEY, "timestamp", first_line(F.col("raw_fastq")).alias("read_id"))


def windowed_messages(records: DataFrame, window: str, delay: str) -> DataFrame:
    """A stream of distinct scored messages with their tumbling window `w` of record time.

    Copies are told within their window, so a message is late only once its window has closed,
    and the keys of closed windows are forgotten.
    """
    scored = scored_messages(records.withWatermark("timestamp", delay))
    windowed = scored.select(*MESSAGE_KEY, F.window("timestamp", window).alias("w"), "quality_score", "mutation_detected")
    return windowed.dropDuplicates([*MESSAGE_KEY, "w"])


def live_metrics(
    records: DataFrame,
    window: str = DAY,
    delay: str = HOUR,
    min_quality: float = DEFAULT_MIN_QUALITY,
) -> DataFrame:
    """QC metrics per tumbling window of record time, emitted once closed (append mode)."""
    return window_metrics(windowed_messages(records, window, delay), min_quality)


def window_metrics(windowed: DataFrame, min_quality: float = DEFAULT_MIN_QUALITY) -> DataFrame:
    """QC metrics per window `w` over distinct scored messages; batch or stream."""
    passed = F.col("quality_score") >= F.lit(float(min_quality))
    agg = windowed.groupBy("w").agg(
        F.count(F.lit(1)).alias("n_reads"),
        F.count_if(~passed).alias("n_rejected"),
        F.count_if(passed & (F.col("mutation_detected") != NO_MATCH)).alias("n_pathogenic"),
        F.avg(F.when(passed, F.col("quality_score"))).alias("mean_quality"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "n_reads",
        "n_rejected",
        "n_pathogenic",
        "mean_quality",
    )


def anomaly_alerts(metrics: DataFrame, max_reject_rate: float = 0.2, min_reads: int = 20) -> DataFrame:
    """Closed windows with at least `min_reads` reads and a reject rate above the limit."""
    rate = F.col("n_rejected") / F.col("n_reads")
    return metrics.filter((F.col("n_reads") >= min_reads) & (rate > max_reject_rate)).select(
        "window_start", "n_reads", rate.alias("reject_rate")
    )


def live_mutation_counts(
    records: DataFrame,
    window: str = DAY,
    delay: str = HOUR,
    min_quality: float = DEFAULT_MIN_QUALITY,
) -> DataFrame:
    """Daily label counts of passing reads, emitted as each window closes.

    The watermark follows all messages' record times, rejects included.
    """
    passing = windowed_messages(records, window, delay).filter(F.col("quality_score") >= F.lit(float(min_quality)))
    agg = passing.groupBy("w", "mutation_detected").agg(
        F.count(F.lit(1)).alias("n_reads")
    )
    return agg.select(F.col("w.start").alias("window_start"), "mutation_detected", "n_reads")


def start_file_ingest(files: DataFrame, records_path: str, rejects_path: str, checkpoint_root: str,
                      trigger: dict | None = None):
    """Frame landed files into records and quarantine incomplete tails, as two queries.

    The file source's checkpoint records which files were processed, so a restart
    never reads a file twice.
    """
    lined = file_lines(files)
    records = start_table_sink(records_from_lines(lined), records_path, f"{checkpoint_root}/records", trigger)
    rejects = start_table_sink(rejects_from_lines(lined), rejects_path, f"{checkpoint_root}/rejects", trigger)
    return [records, rejects]


BATCH_PROGRESS_SCHEMA = (
    "sink string, batch_id long, started_at string, num_input_rows long, "
    "input_rows_per_second double, processed_rows_per_second double, "
    "trigger_ms long, add_batch_ms long, rows_dropped_by_watermark long"
)


class BatchLog(StreamingQueryListener):
    """Records the progress of every micro-batch from the moment it is created.

    Spark itself keeps only the latest batches of a query. The log holds one small
    row per batch, never data rows.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._rows: dict[str, list[tuple]] = {}
        self._ended: dict[str, threading.Event] = {}
        spark.streams.addListener(self)

    def onQueryStarted(self, event) -> None:
        self._ended.setdefault(str(event.runId), threading.Event())

    def onQueryProgress(self, event) -> None:
        p = event.progress
        dropped = sum(int(op.numRowsDroppedByWatermark or 0) for op in (p.stateOperators or []))
        self._rows.setdefault(str(p.runId), []).append((
            int(p.batchId), p.timestamp, int(p.numInputRows),
            float(p.inputRowsPerSecond or 0.0), float(p.processedRowsPerSecond or 0.0),
            int(p.durationMs.get("triggerExecution", 0)), int(p.durationMs.get("addBatch", 0)), dropped,
        ))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._ended.setdefault(str(event.runId), threading.Event()).set()

    def report(self, named_queries: dict) -> DataFrame:
        """One row per batch of the queries, which have ended; the log stops listening.

        Input rows, arrival and processing rates, the time the trigger and the sink
        write took, and rows dropped as later than the watermark.
        """
        for query in named_queries.values():
            if not self._ended.setdefault(str(query.runId), threading.Event()).wait(60):
                raise TimeoutError(f"query {query.runId} has not reported its end, so its last batches may be missing")
        self._spark.streams.removeListener(self)
        # A batch that reports again while it waits for input counts with its first report.
        rows = {(sink, row[0]): (sink, *row) for sink, query in named_queries.items() for row in reversed(self._rows.get(str(query.runId), []))}
        out = self._spark.createDataFrame(sorted(rows.values()), BATCH_PROGRESS_SCHEMA)
        return out.withColumn("started_at", F.to_timestamp("started_at"))
