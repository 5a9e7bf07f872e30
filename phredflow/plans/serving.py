"""Jobs over the keyed serving table: its cell export, and the table the QC job keeps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phredflow import tables
from phredflow.operators import dashboard, reports, serving
from phredflow.plans.reads import SCORED_MESSAGES_SQL, bus, lake_rows, utf8_text_sql
from phredflow.operators.qc import qc_transform
from phredflow.sources import serving_cells
from phredflow.sources.serving_store import ServingTable, write_snapshot
from phredflow.session import run_folder


def scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed serving rows from the cell export."""
    return serving_cells.serving_scan(tables.read(spark, tables_dir, tables.SERVING_CELLS))


def served_from_bus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving rows the QC job keeps for the bus export: latest passing row per read id.

    Exported copies are identical, so the latest-row aggregate needs no dedupe first.
    """
    return serving.latest_per_read(qc_transform(bus(spark, tables_dir)))


def serving_scan(spark, tables_dir):
    return scan(spark, tables_dir)


def total_reads(spark, tables_dir):
    return dashboard.total_reads(scan(spark, tables_dir))


def pathogenic_count(spark, tables_dir):
    return dashboard.pathogenic_count(scan(spark, tables_dir))


def pathogenic_reads(spark, tables_dir):
    return dashboard.pathogenic_reads(scan(spark, tables_dir))


def mean_quality(spark, tables_dir):
    return dashboard.mean_quality(scan(spark, tables_dir))


def quality_delta(spark, tables_dir):
    return dashboard.quality_delta(scan(spark, tables_dir))


def mutation_distribution(spark, tables_dir):
    return dashboard.mutation_distribution(scan(spark, tables_dir))


def feed_status(spark, tables_dir):
    return dashboard.feed_status(scan(spark, tables_dir))


def priority_alerts(spark, tables_dir):
    return dashboard.priority_alerts(scan(spark, tables_dir))


def dashboard_refresh(spark, tables_dir):
    """Headline figures, histogram and alert list from one scan of the serving table.

    The scan is written once as a snapshot so the three results share it; the
    histogram and alerts are written beside it and the headline row is returned.
    """
    folder = run_folder(spark, "dashboard_refresh")
    write_snapshot(scan(spark, tables_dir), f"{folder}/serving")
    rows = spark.read.parquet(f"{folder}/serving")
    dashboard.mutation_distribution(rows).write.parquet(f"{folder}/histogram")
    dashboard.priority_alerts(rows).write.parquet(f"{folder}/alerts")
    return dashboard.dashboard_figures(rows)


def retracted_findings(spark, tables_dir):
    return serving_cells.retracted_findings(tables.read(spark, tables_dir, tables.SERVING_CELLS))


def serving_history(spark, tables_dir):
    """What was shown of each read, and from when until when."""
    return serving_cells.serving_history(tables.read(spark, tables_dir, tables.SERVING_CELLS))


def read_lookup(spark, tables_dir):
    ids = tables.read(spark, tables_dir, tables.READ_MANIFEST).select("read_id")
    return serving.read_lookup(scan(spark, tables_dir), ids)


def served_mutation_counts(spark, tables_dir):
    """Good-quality reads per mutation signature, counted on the latest row per read id."""
    return (
        dashboard.pathogenic_reads(served_from_bus(spark, tables_dir))
        .groupBy("mutation")
        .agg(F.count(F.lit(1)).alias("n_reads"))
    )


def end_to_end_kpis(spark, tables_dir):
    return dashboard.dashboard_figures(served_from_bus(spark, tables_dir))


def serving_lake_reconcile(spark, tables_dir):
    return reports.serving_lake_reconcile(lake_rows(spark, tables_dir), served_from_bus(spark, tables_dir))


def serving_rebuild(spark, tables_dir, path: str | None = None):
    """Fold the lake history into one snapshot that replaces the serving table at `path`, and return the table.

    Without a path, the table is a new one.
    """
    table = ServingTable(path or f"{run_folder(spark, 'serving_rebuild')}/serving")
    table.rebuild(lake_rows(spark, tables_dir))
    return table.read(spark)


# Reference SQL (DuckDB dialect) stating what the serving queries return, over the
# input tables registered as views under their own names. Tests compare the
# queries with it.

# Served rows of the cell export: newest cell per qualifier of family cf1.
SERVING_SCAN_SQL_CTE = f"""
WITH keys AS (
    SELECT row_key FROM serving_cells GROUP BY row_key
), cells AS (
    SELECT row_key, qualifier, arg_max(value, version) AS value
    FROM serving_cells
    WHERE family = 'cf1' AND qualifier IN ('mutation', 'quality', 'date')
    GROUP BY row_key, qualifier
), served AS (
    SELECT {utf8_text_sql("k.row_key")} AS read_id,
           coalesce({utf8_text_sql("m.value")}, 'Unknown') AS mutation,
           coalesce(CAST(trim({utf8_text_sql("q.value")}) AS DOUBLE), 0.0) AS quality,
           coalesce({utf8_text_sql("d.value")}, '') AS date
    FROM keys k
    LEFT JOIN cells m ON m.row_key = k.row_key AND m.qualifier = 'mutation'
    LEFT JOIN cells q ON q.row_key = k.row_key AND q.qualifier = 'quality'
    LEFT JOIN cells d ON d.row_key = k.row_key AND d.qualifier = 'date'
), pathogenic AS (
    SELECT * FROM served WHERE mutation NOT IN ('NONE', 'Unknown')
)
"""

# Dashboard figures over a CTE named served.
_FIGURES_SELECT = """
SELECT count(*) AS total_reads,
       count(*) FILTER (WHERE mutation NOT IN ('NONE', 'Unknown')) AS pathogenic_reads,
       avg(quality) AS mean_quality,
       CASE WHEN count(*) > 0 THEN format('{:.2f}', avg(quality)) END AS mean_text,
       CASE WHEN count(*) > 0 THEN format('{:.1f}', avg(quality) - 30) END AS delta_text,
       CASE WHEN count(*) = 0 THEN 'waiting'
            WHEN count(*) FILTER (WHERE mutation NOT IN ('NONE', 'Unknown')) = 0 THEN 'clear'
            ELSE 'alerts' END AS status
FROM served"""

SERVING_SCAN_SQL = SERVING_SCAN_SQL_CTE + "SELECT * FROM served"

TOTAL_READS_SQL = SERVING_SCAN_SQL_CTE + "SELECT count(*) AS total_reads FROM served"

PATHOGENIC_COUNT_SQL = SERVING_SCAN_SQL_CTE + "SELECT count(*) AS pathogenic_reads FROM pathogenic"

PATHOGENIC_READS_SQL = SERVING_SCAN_SQL_CTE + "SELECT * FROM pathogenic"

MEAN_QUALITY_SQL = SERVING_SCAN_SQL_CTE + "SELECT avg(quality) AS mean_quality FROM served"

QUALITY_DELTA_SQL = (
    SERVING_SCAN_SQL_CTE
    + """SELECT avg(quality) AS mean_quality, avg(quality) - 30 AS delta,
       CASE WHEN count(*) > 0 THEN format('{:.2f}', avg(quality)) END AS mean_text,
       CASE WHEN count(*) > 0 THEN format('{:.1f}', avg(quality) - 30) END AS delta_text
FROM served"""
)

MUTATION_DISTRIBUTION_SQL = (
    SERVING_SCAN_SQL_CTE
    + """SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, mutation) AS INTEGER) AS rank,
       mutation, count(*) AS n_reads
FROM pathogenic GROUP BY mutation"""
)

FEED_STATUS_SQL = SERVING_SCAN_SQL_CTE + f"SELECT status FROM ({_FIGURES_SELECT})"

PRIORITY_ALERTS_SQL = (
    SERVING_SCAN_SQL_CTE
    + """SELECT CAST(row_number() OVER (ORDER BY date DESC, read_id) AS INTEGER) AS rank,
       read_id, mutation, quality, date
FROM pathogenic ORDER BY date DESC, read_id LIMIT 10"""
)

DASHBOARD_REFRESH_SQL = SERVING_SCAN_SQL_CTE + _FIGURES_SELECT

RETRACTED_FINDINGS_SQL = f"""
WITH mut AS (
    SELECT row_key, version, {utf8_text_sql("value")} AS label
    FROM serving_cells WHERE family = 'cf1' AND qualifier = 'mutation'
), cur AS (
    SELECT row_key, max(version) AS current_version, arg_max(label, version) AS label
    FROM mut GROUP BY row_key
), older AS (
    SELECT m.row_key, max(m.version) AS retracted_version, arg_max(m.label, m.version) AS retracted_mutation
    FROM mut m JOIN cur c ON m.row_key = c.row_key
    WHERE m.version < c.current_version AND m.label NOT IN ('NONE', 'Unknown')
    GROUP BY m.row_key
)
SELECT {utf8_text_sql("c.row_key")} AS read_id, o.retracted_mutation, o.retracted_version, c.current_version
FROM cur c JOIN older o ON c.row_key = o.row_key
WHERE c.label = 'NONE'
"""

SERVING_HISTORY_SQL = f"""
WITH versions AS (
    SELECT row_key, version,
           max(value) FILTER (WHERE family = 'cf1' AND qualifier = 'mutation') AS m,
           max(value) FILTER (WHERE family = 'cf1' AND qualifier = 'quality') AS q,
           max(value) FILTER (WHERE family = 'cf1' AND qualifier = 'date') AS d
    FROM serving_cells GROUP BY row_key, version
), known AS (
    SELECT row_key, version, last_value(m IGNORE NULLS) OVER so_far AS m,
           last_value(q IGNORE NULLS) OVER so_far AS q, last_value(d IGNORE NULLS) OVER so_far AS d
    FROM versions
    WINDOW so_far AS (PARTITION BY row_key ORDER BY version ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), states AS (
    SELECT row_key, version, coalesce({utf8_text_sql("m")}, 'Unknown') AS mutation,
           coalesce(CAST(trim({utf8_text_sql("q")}) AS DOUBLE), 0.0) AS quality, coalesce({utf8_text_sql("d")}, '') AS date
    FROM known
), changes AS (
    SELECT * FROM states
    WINDOW in_order AS (PARTITION BY row_key ORDER BY version)
    QUALIFY row_number() OVER in_order = 1 OR (mutation, quality, date) IS DISTINCT FROM
        (lag(mutation) OVER in_order, lag(quality) OVER in_order, lag(date) OVER in_order)
)
SELECT {utf8_text_sql("row_key")} AS read_id, version AS valid_from,
       lead(version) OVER (PARTITION BY row_key ORDER BY version) AS valid_to, mutation, quality, date
FROM changes"""

READ_LOOKUP_SQL = (
    SERVING_SCAN_SQL_CTE
    + "SELECT * FROM served WHERE read_id IN (SELECT read_id FROM read_manifest WHERE read_id IS NOT NULL)"
)

# Serving rows the QC job keeps for the bus export: latest passing row per read id.
SERVED_FROM_BUS_SQL_CTE = (
    SCORED_MESSAGES_SQL
    + """, bus_served AS (
    SELECT read_id, mutation_detected AS mutation, quality_score AS quality,
           strftime(processing_date, '%Y-%m-%d') AS date
    FROM lake
    QUALIFY row_number() OVER (
        PARTITION BY read_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC, topic DESC) = 1
)
"""
)

SERVED_MUTATION_COUNTS_SQL = (
    SERVED_FROM_BUS_SQL_CTE + "SELECT mutation, count(*) AS n_reads FROM bus_served "
    "WHERE mutation <> 'NONE' GROUP BY mutation"
)

SERVING_REBUILD_SQL = SERVED_FROM_BUS_SQL_CTE + "SELECT * FROM bus_served"

END_TO_END_KPIS_SQL = SERVED_FROM_BUS_SQL_CTE + ", served AS (SELECT * FROM bus_served)" + _FIGURES_SELECT

SERVING_LAKE_RECONCILE_SQL = (
    SERVED_FROM_BUS_SQL_CTE
    + """SELECT l.processing_date, l.lake_rows, l.lake_ids, coalesce(s.served_ids, 0) AS served_ids
FROM (SELECT processing_date, count(*) AS lake_rows, count(DISTINCT read_id) AS lake_ids
      FROM lake GROUP BY processing_date) l
LEFT JOIN (SELECT date, count(*) AS served_ids FROM bus_served GROUP BY date) s
  ON strftime(l.processing_date, '%Y-%m-%d') = s.date"""
)
