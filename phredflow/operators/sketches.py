"""Approximate figures for lake-scale dashboards: distinct reads and quality percentiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14

# percentile_approx accuracy: rank error at most 1/accuracy of the row count.
PERCENTILE_ACCURACY = 10_000


def daily_read_sketches(reads: DataFrame) -> DataFrame:
    """One HLL sketch of distinct read ids per processing date; sketches merge losslessly."""
    return reads.groupBy("processing_date").agg(F.hll_sketch_agg("read_id", HLL_LG_K).alias("sketch"))


def approx_served_reads(reads: DataFrame) -> DataFrame:
    """Estimated distinct read ids among passing reads, merged from daily sketches."""
    merged = daily_read_sketches(reads).agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("bigint").alias("n_reads_estimate"))


def approx_quality_percentiles(reads: DataFrame) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile quality scores; each is an actual score."""
    p = F.percentile_approx("quality_score", [0.05, 0.5, 0.95], PERCENTILE_ACCURACY)
    return reads.agg(p.alias("p")).select(F.col("p")[0].alias("p05"), F.col("p")[1].alias("p50"), F.col("p")[2].alias("p95"))
