"""Approximate dashboard figures against exact ones, and the publish round trip."""

from conftest import tables_dir
from phredflow.plans import files, reads
from rows import assert_same_rows, spark_rows


def test_distinct_read_estimate_is_close(spark):
    folder = tables_dir("sf0.01")
    exact = reads.lake_rows(spark, folder).select("read_id").distinct().count()
    estimate = reads.approx_served_reads(spark, folder).first()["n_reads_estimate"]
    assert abs(estimate - exact) <= 0.05 * exact


def test_quality_percentiles_are_scores_of_the_right_rank(spark):
    folder = tables_dir("sf0.01")
    scores = sorted(r[0] for r in reads.lake_rows(spark, folder).select("quality_score").collect())
    got = reads.approx_quality_percentiles(spark, folder).first()
    n = len(scores)
    for q, value in ((0.05, got["p05"]), (0.5, got["p50"]), (0.95, got["p95"])):
        assert value in scores
        lo = sum(1 for s in scores if s < value)
        hi = sum(1 for s in scores if s <= value)
        target = q * n
        assert lo - 1 <= target <= hi + 1
