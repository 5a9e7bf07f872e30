"""QC reports over processed reads and the lake: per day, lane, barcode, instrument.

The "before the gate" reports take every distinct message scored and labelled
(see qc.scored_messages); all of them are single grouped aggregates whose
partial aggregation runs before the shuffle, so a hot flowcell or day never
gathers its rows into one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phredflow.functions import barcode, header_fields
from phredflow.panel import DEFAULT_MIN_QUALITY, NO_MATCH
from phredflow.schemas import MESSAGE_KEY

SCORED_COLUMNS = [*MESSAGE_KEY, "timestamp", "read_id", "quality_score", "mutation_detected", "processing_date"]


def _passed(min_quality):
    return F.col("quality_score") >= F.lit(float(min_quality))


def narrow_scored(scored: DataFrame) -> DataFrame:
    """Distinct messages reduced to the columns the reports use (dedupe after narrowing)."""
    return scored.select(*SCORED_COLUMNS).dropDuplicates(MESSAGE_KEY)


def daily_qc_report(scored: DataFrame, min_quality: float = DEFAULT_MIN_QUALITY) -> DataFrame:
    """Per UTC day: messages, rejects, reject rate, findings and mean passing quality."""
    passed = _passed(min_quality)
    agg = scored.groupBy(F.col("processing_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(~passed).alias("n_rejected"),
        F.count_if(passed & (F.col("mutation_detected") != NO_MATCH)).alias("n_findings"),
        F.avg(F.when(passed, F.col("quality_score"))).alias("mean_quality"),
    )
    return agg.select(
        "day",
        "n_messages",
        "n_rejected",
        (F.col("n_rejected") / F.col("n_messages")).alias("reject_rate"),
        "n_findings",
        "mean_quality",
    )


def qc_run_summary(scored: DataFrame, min_quality: float = DEFAULT_MIN_QUALITY) -> DataFrame:
    """One row: messages in, passed, rejected, findings, distinct passing ids, mean quality."""
    passed = _passed(min_quality)
    return scored.agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(passed).alias("n_passed"),
        F.count_if(~passed).alias("n_rejected"),
        F.count_if(passed & (F.col("mutation_detected") != NO_MATCH)).alias("n_findings"),
        F.count_distinct(F.when(passed, F.col("read_id"))).alias("n_passed_ids"),
        F.avg(F.when(passed, F.col("quality_score"))).alias("mean_quality"),
    )


def _yield_aggs(min_quality):
    return [
        F.count(F.lit(1)).alias("n_reads"),
        F.count_if(_passed(min_quality)).alias("n_passed"),
        F.avg("quality_score").alias("mean_quality"),
    ]


def lane_quality(scored: DataFrame, min_quality: float = DEFAULT_MIN_QUALITY) -> DataFrame:
    """Per (instrument, run, flowcell, lane) from the read header; unparsable headers group as nulls."""
    h = header_fields(F.col("read_id"))
    return scored.groupBy(
        h["instrument"].alias("instrument"),
        h["run"].alias("run"),
        h["flowcell"].alias("flowcell"),
        h["lane"].alias("lane"),
    ).agg(*_yield_aggs(min_quality))


def barcode_quality(scored: DataFrame, min_quality: float = DEFAULT_MIN_QUALITY) -> DataFrame:
    """Per (flowcell, sample barcode) from the read header."""
    h = header_fields(F.col("read_id"))
    return scored.groupBy(
        h["flowcell"].alias("flowcell"), barcode(F.col("read_id")).alias("barcode")
    ).agg(*_yield_aggs(min_quality))


def instrument_daily_quality(scored: DataFrame, min_quality: float = DEFAULT_MIN_QUALITY) -> DataFrame:
    """Per (instrument, UTC day): messages, rejects, reject rate and mean score."""
    h = header_fields(F.col("read_id"))
    agg = scored.groupBy(h["instrument"].alias("instrument"), F.col("processing_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_reads"),
        F.count_if(~_passed(min_quality)).alias("n_rejected"),
        F.avg("quality_score").alias("mean_quality"),
    )
    return agg.select(
        "instrument",
        "day",
        "n_reads",
        "n_rejected",
        (F.col("n_rejected") / F.col("n_reads")).alias("reject_rate"),
        "mean_quality",
    )


def mutation_patterns(lake: DataFrame) -> DataFrame:
    """Each label's daily lake row count and its share of that day's rows."""
    counts = lake.groupBy("processing_date", "mutation_detected").agg(F.count(F.lit(1)).alias("n_reads"))
    # Shares are taken over the aggregated (date, label) table, a few rows per day.
    day = Window.partitionBy("processing_date")
    return counts.withColumn("share", F.col("n_reads") / F.sum("n_reads").over(day))


def repeated_read_ids(lake: DataFrame) -> DataFrame:
    """Read ids passing in two or more messages, with the label the serving table keeps."""
    latest = F.max(F.struct("timestamp", "partition", "offset", "topic", "mutation_detected"))
    agg = lake.groupBy("read_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set("processing_date")).cast("bigint").alias("n_days"),
        F.size(F.collect_set("mutation_detected")).cast("bigint").alias("n_labels"),
        latest["mutation_detected"].alias("served_mutation"),
    )
    return agg.filter(F.col("n_rows") >= 2)


def serving_lake_reconcile(lake: DataFrame, serving: DataFrame) -> DataFrame:
    """Per lake date: lake rows, distinct lake read ids, and serving rows dated that day."""
    per_day = lake.groupBy("processing_date").agg(
        F.count(F.lit(1)).alias("lake_rows"), F.count_distinct("read_id").alias("lake_ids")
    )
    served = serving.groupBy(F.col("date").alias("_d")).agg(F.count(F.lit(1)).alias("served_ids"))
    joined = per_day.join(served, per_day["processing_date"].cast("string") == served["_d"], "left")
    return joined.select(
        "processing_date", "lake_rows", "lake_ids", F.coalesce(F.col("served_ids"), F.lit(0)).alias("served_ids")
    )


def cycle_quality(parsed: DataFrame) -> DataFrame:
    """Per flowcell and position along the reads: quality, error rate and base composition.

    Takes distinct parsed messages. Only reads with as many qualities as bases, plain bases and
    printable qualities count. Each task first counts how often a flowcell has each quality at each
    position, so what is shuffled and sorted are those counts, at most 94 for a position.
    """
    sound = F.col("dna_sequence").rlike(r"^[ACGTNacgtn]+\z") & F.col("quality_string").rlike(r"^[!-~]+\z")
    reads = parsed.filter((F.length("dna_sequence") == F.length("quality_string")) & sound).select(
        header_fields(F.col("read_id"))["flowcell"].alias("flowcell"),
        F.split(F.upper("dna_sequence"), "").alias("bases"),
        F.split("quality_string", "").alias("qualities"),
    )
    places = reads.select("flowcell", "bases", F.posexplode("qualities").alias("place", "quality"))
    base = F.get("bases", "place")
    counts = places.select("flowcell", (F.col("place") + 1).alias("position"), (F.ascii("quality") - 33).alias("quality"), base.alias("base")).groupBy(
        "flowcell", "position", "quality"
    ).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("base").isin("G", "C")).alias("gc"), F.count_if(F.col("base") == "N").alias("unknown"))
    position = Window.partitionBy("flowcell", "position")
    reached = counts.withColumn("up_to", F.sum("n").over(position.orderBy("quality"))).withColumn("of", F.sum("n").over(position))
    n, quality = F.sum("n"), F.col("quality")
    return reached.groupBy("flowcell", "position").agg(
        n.alias("n_reads"),
        (F.sum(quality * F.col("n")) / n).alias("mean_quality"),
        F.min(F.when(F.col("up_to") * 4 >= F.col("of"), quality)).alias("lower_quartile"),
        F.min(F.when(F.col("up_to") * 2 >= F.col("of"), quality)).alias("median"),
        (F.sum(F.pow(F.lit(10.0), -quality / 10) * F.col("n")) / n).alias("error_rate"),
        F.try_divide(F.sum("gc"), n - F.sum("unknown")).alias("gc_share"),
        (F.sum("unknown") / n).alias("n_share"),
    )
