"""Each batch query against reference SQL run by DuckDB over the same tables."""

import glob
import os

import duckdb
import pytest

from conftest import tables_dir
from phredflow.plans import cohort, lake, reads, serving, streams
from rows import assert_same_rows, spark_rows

CASES = {
    "decode_payload": (reads.decode_payload, reads.DECODE_PAYLOAD_SQL),
    "parse_reads": (reads.parse_reads, reads.PARSE_READS_SQL),
    "score_reads": (reads.score_reads, reads.SCORE_READS_SQL),
    "quality_gate": (reads.quality_gate, reads.QUALITY_GATE_SQL),
    "classify_reads": (reads.classify_reads, reads.CLASSIFY_READS_SQL),
    "processing_date": (reads.processing_date, reads.PROCESSING_DATE_SQL),
    "qc_reads": (reads.qc_reads, reads.QC_READS_SQL),
    "header_tap": (reads.header_tap, reads.HEADER_TAP_SQL),
    "qc_rejects": (reads.qc_rejects, reads.QC_REJECTS_SQL),
    "qc_run_summary": (reads.qc_run_summary, reads.QC_RUN_SUMMARY_SQL),
    "serving_cell_text": (reads.serving_cell_text, reads.SERVING_CELL_TEXT_SQL),
    "mutation_only_feed": (reads.mutation_only_feed, reads.MUTATION_ONLY_FEED_SQL),
    "daily_qc_report": (reads.daily_qc_report, reads.DAILY_QC_REPORT_SQL),
    "lane_quality": (reads.lane_quality, reads.LANE_QUALITY_SQL),
    "barcode_quality": (reads.barcode_quality, reads.BARCODE_QUALITY_SQL),
    "instrument_daily_quality": (reads.instrument_daily_quality, reads.INSTRUMENT_DAILY_QUALITY_SQL),
    "late_rows": (reads.late_rows, reads.LATE_ROWS_SQL),
    "panel_screen": (reads.panel_screen, reads.PANEL_SCREEN_SQL),
    "repeated_read_ids": (reads.repeated_read_ids, reads.REPEATED_READ_IDS_SQL),
    "mutation_patterns": (reads.mutation_patterns, reads.MUTATION_PATTERNS_SQL),
    "rescued_reads": (reads.rescued_reads, reads.RESCUED_READS_SQL),
    "cycle_quality": (reads.cycle_quality, reads.CYCLE_QUALITY_SQL),
    "motif_enrichment": (reads.motif_enrichment, reads.MOTIF_ENRICHMENT_SQL),
    "serving_scan": (serving.serving_scan, serving.SERVING_SCAN_SQL),
    "total_reads": (serving.total_reads, serving.TOTAL_READS_SQL),
    "pathogenic_count": (serving.pathogenic_count, serving.PATHOGENIC_COUNT_SQL),
    "pathogenic_reads": (serving.pathogenic_reads, serving.PATHOGENIC_READS_SQL),
    "mean_quality": (serving.mean_quality, serving.MEAN_QUALITY_SQL),
    "quality_delta": (serving.quality_delta, serving.QUALITY_DELTA_SQL),
    "mutation_distribution": (serving.mutation_distribution, serving.MUTATION_DISTRIBUTION_SQL),
    "feed_status": (serving.feed_status, serving.FEED_STATUS_SQL),
    "priority_alerts": (serving.priority_alerts, serving.PRIORITY_ALERTS_SQL),
    "dashboard_refresh": (serving.dashboard_refresh, serving.DASHBOARD_REFRESH_SQL),
    "retracted_findings": (serving.retracted_findings, serving.RETRACTED_FINDINGS_SQL),
    "serving_history": (serving.serving_history, serving.SERVING_HISTORY_SQL),
    "manifest_proposals": (cohort.manifest_proposals, cohort.MANIFEST_PROPOSALS_SQL),
    "read_lookup": (serving.read_lookup, serving.READ_LOOKUP_SQL),
    "served_mutation_counts": (serving.served_mutation_counts, serving.SERVED_MUTATION_COUNTS_SQL),
    "serving_rebuild": (serving.serving_rebuild, serving.SERVING_REBUILD_SQL),
    "end_to_end_kpis": (serving.end_to_end_kpis, serving.END_TO_END_KPIS_SQL),
    "serving_lake_reconcile": (serving.serving_lake_reconcile, serving.SERVING_LAKE_RECONCILE_SQL),
    "patient_profile": (cohort.patient_profile, cohort.PATIENT_PROFILE_SQL),
    "patient_label_counts": (cohort.patient_label_counts, cohort.PATIENT_LABEL_COUNTS_SQL),
    "unmatched_served_reads": (cohort.unmatched_served_reads, cohort.UNMATCHED_SERVED_READS_SQL),
    "patient_priority_alerts": (cohort.patient_priority_alerts, cohort.PATIENT_PRIORITY_ALERTS_SQL),
    "cohort_prevalence": (cohort.cohort_prevalence, cohort.COHORT_PREVALENCE_SQL),
    "gene_correlation": (cohort.gene_correlation, cohort.GENE_CORRELATION_SQL),
    "read_qc_stream": (streams.read_qc_stream, streams.READ_QC_STREAM_SQL),
    "lake_append": (streams.lake_append, streams.LAKE_APPEND_SQL),
    "serving_upsert": (streams.serving_upsert, streams.SERVING_UPSERT_SQL),
    "serving_compaction": (streams.serving_compaction, streams.SERVING_COMPACTION_SQL),
    "stream_source": (streams.stream_source, streams.STREAM_SOURCE_SQL),
    "stream_header_tap": (streams.stream_header_tap, streams.STREAM_HEADER_TAP_SQL),
    "dual_sink_fanout": (streams.dual_sink_fanout, streams.DUAL_SINK_FANOUT_SQL),
    "live_metrics": (streams.live_metrics, streams.LIVE_METRICS_SQL),
    "anomaly_alerts": (streams.anomaly_alerts, streams.ANOMALY_ALERTS_SQL),
    "live_mutation_counts": (streams.live_mutation_counts, streams.LIVE_MUTATION_COUNTS_SQL),
    "patient_finding_alerts": (streams.patient_finding_alerts, streams.PATIENT_FINDING_ALERTS_SQL),
    "late_row_drops": (streams.late_row_drops, streams.LATE_ROW_DROPS_SQL),
    "raw_archive": (lake.raw_archive, lake.RAW_ARCHIVE_SQL),
    "lake_backfill": (lake.lake_backfill, lake.LAKE_BACKFILL_SQL),
    "lake_sql": (lake.lake_sql, lake.LAKE_SQL_SQL),
}

_connections = {}


def duck(folder: str):
    if folder not in _connections:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for path in glob.glob(os.path.join(folder, "*.parquet")):
            name = os.path.basename(path)[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        _connections[folder] = con
    return _connections[folder]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, data):
    folder = tables_dir(data)
    query, sql = CASES[name]
    result = query(spark, folder)
    cur = duck(folder).execute(sql)
    expected_cols = [d[0] for d in cur.description]
    assert sorted(result.columns) == sorted(expected_cols)
    expected = cur.fetchall()
    order = [expected_cols.index(c) for c in result.columns]
    assert_same_rows(spark_rows(result), [tuple(r[i] for i in order) for r in expected])
