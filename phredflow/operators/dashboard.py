"""Headline figures, label histogram and alert list over serving rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phredflow.functions import fixed_decimals, is_finding
from phredflow.panel import QUALITY_TARGET


def pathogenic_reads(serving: DataFrame) -> DataFrame:
    """Serving rows carrying a finding: label neither exactly NONE nor exactly Unknown."""
    return serving.filter(is_finding(F.col("mutation")))


def _status(total, pathogenic):
    return F.when(total == 0, "waiting").when(pathogenic == 0, "clear").otherwise("alerts")


def dashboard_figures(serving: DataFrame, target: float = QUALITY_TARGET) -> DataFrame:
    """One row: total_reads, pathogenic_reads, mean_quality, mean_text, delta_text, status.

    All figures come from a single aggregate over the serving rows.
    """
    agg = serving.agg(
        F.count(F.lit(1)).alias("total_reads"),
        F.count_if(is_finding(F.col("mutation"))).alias("pathogenic_reads"),
        F.avg("quality").alias("mean_quality"),
    )
    delta = F.col("mean_quality") - F.lit(float(target))
    return agg.select(
        "total_reads",
        "pathogenic_reads",
        "mean_quality",
        fixed_decimals(F.col("mean_quality"), 2).alias("mean_text"),
        fixed_decimals(delta, 1).alias("delta_text"),
        _status(F.col("total_reads"), F.col("pathogenic_reads")).alias("status"),
    )


def total_reads(serving: DataFrame) -> DataFrame:
    return serving.agg(F.count(F.lit(1)).alias("total_reads"))


def pathogenic_count(serving: DataFrame) -> DataFrame:
    return serving.agg(F.count_if(is_finding(F.col("mutation"))).alias("pathogenic_reads"))


def mean_quality(serving: DataFrame) -> DataFrame:
    return serving.agg(F.avg("quality").alias("mean_quality"))


def quality_delta(serving: DataFrame, target: float = QUALITY_TARGET) -> DataFrame:
    """Mean quality against the target with the dashboard's display texts."""
    delta = F.col("mean_quality") - F.lit(float(target))
    return mean_quality(serving).select(
        "mean_quality",
        delta.alias("delta"),
        fixed_decimals(F.col("mean_quality"), 2).alias("mean_text"),
        fixed_decimals(delta, 1).alias("delta_text"),
    )


def feed_status(serving: DataFrame) -> DataFrame:
    return dashboard_figures(serving).select("status")


def mutation_distribution(serving: DataFrame) -> DataFrame:
    """Pathogenic reads per exact label, largest first, ranked from 1."""
    counts = pathogenic_reads(serving).groupBy("mutation").agg(F.count(F.lit(1)).alias("n_reads"))
    # The histogram has one row per distinct label, so ranking it in one partition is cheap.
    order = Window.orderBy(F.col("n_reads").desc(), F.col("mutation").asc())
    return counts.select(F.row_number().over(order).alias("rank"), "mutation", "n_reads")


def priority_alerts(serving: DataFrame, k: int = 10) -> DataFrame:
    """The k most recent findings by date text (empty last), ties by read_id."""
    top = (
        pathogenic_reads(serving)
        .orderBy(F.col("date").desc(), F.col("read_id").asc())
        .limit(k)
    )
    order = Window.orderBy(F.col("date").desc(), F.col("read_id").asc())
    return top.select(F.row_number().over(order).alias("rank"), "read_id", "mutation", "quality", "date")


__all__ = [
    "dashboard_figures",
    "feed_status",
    "mean_quality",
    "mutation_distribution",
    "pathogenic_count",
    "pathogenic_reads",
    "priority_alerts",
    "quality_delta",
    "total_reads",
]
