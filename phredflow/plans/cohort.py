"""Patient-level jobs: the serving table joined to the sample manifest."""

from pyspark.sql import DataFrame, SparkSession

from phredflow import tables
from phredflow.operators import cohort
from phredflow.operators.qc import qc_transform
from phredflow.plans.reads import SCORED_MESSAGES_SQL, bus, lake_rows
from phredflow.plans.serving import SERVING_SCAN_SQL_CTE, scan
from phredflow.session import run_folder
from phredflow.sources import release


def manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read(spark, tables_dir, tables.READ_MANIFEST)


def matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort.matched_reads(scan(spark, tables_dir), manifest(spark, tables_dir))


def patient_profile(spark, tables_dir):
    return cohort.patient_profile(matched(spark, tables_dir))


def gene_correlation(spark, tables_dir):
    return cohort.gene_correlation(matched(spark, tables_dir))


def patient_label_counts(spark, tables_dir):
    return cohort.patient_label_counts(matched(spark, tables_dir))


def unmatched_served_reads(spark, tables_dir):
    return cohort.unmatched_served_reads(scan(spark, tables_dir), manifest(spark, tables_dir))


def patient_priority_alerts(spark, tables_dir):
    return cohort.patient_priority_alerts(matched(spark, tables_dir))


def cohort_prevalence(spark, tables_dir):
    return cohort.cohort_prevalence(matched(spark, tables_dir))


def manifest_proposals(spark, tables_dir):
    """The likely patient of each passing read that the manifest lacks."""
    return cohort.manifest_proposals(qc_transform(bus(spark, tables_dir)), manifest(spark, tables_dir))


def research_release(spark, tables_dir, secret: str | None = None, path: str | None = None):
    """The lake's reads per patient without identities, written as a table at `path` and read from there.

    Without a secret the release gets one of its own, so it cannot be linked to any other.
    """
    path = path or f"{run_folder(spark, 'research_release')}/reads"
    release.write_release(lake_rows(spark, tables_dir), manifest(spark, tables_dir), path, secret)
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect) stating what the patient queries return, over the
# input tables registered as views under their own names. Tests compare the
# queries with it.
MATCHED_READS_SQL_CTE = (
    SERVING_SCAN_SQL_CTE
    + """, manifest AS (
    SELECT DISTINCT read_id, patient_id FROM read_manifest WHERE patient_id IS NOT NULL
), matched AS (
    SELECT m.patient_id, s.* FROM served s JOIN manifest m ON s.read_id = m.read_id
), matched_findings AS (
    SELECT * FROM matched WHERE mutation NOT IN ('NONE', 'Unknown')
), profile AS (
    SELECT patient_id, count(*) AS total_reads,
           count(*) FILTER (WHERE mutation NOT IN ('NONE', 'Unknown')) AS pathogenic_reads,
           avg(quality) AS mean_quality,
           coalesce(string_agg(DISTINCT mutation, ',' ORDER BY mutation)
                    FILTER (WHERE mutation NOT IN ('NONE', 'Unknown')), '') AS mutations
    FROM matched GROUP BY patient_id
)
"""
)

MANIFEST_PROPOSALS_SQL = (
    SCORED_MESSAGES_SQL
    + """, ids AS (
    SELECT DISTINCT read_id, NULL AS patient_id FROM lake
    WHERE read_id NOT IN (SELECT read_id FROM read_manifest WHERE patient_id IS NOT NULL)
    UNION ALL SELECT DISTINCT read_id, patient_id FROM read_manifest WHERE patient_id IS NOT NULL
), headers AS (
    SELECT *, regexp_replace(trim(read_id, ' ' || chr(9) || chr(13)), '^@', '') AS header FROM ids
), parts AS (
    SELECT *, string_split(split_part(header, ' ', 1), ':') AS fields, header[strpos(header, ' ') + 1:] AS rest,
           len(fields) = 7 AND strpos(header, ' ') > 0 AND contains(rest, ':') AS known
    FROM headers
), samples AS (
    SELECT read_id, patient_id, CASE WHEN known THEN fields[3] END AS flowcell,
           CASE WHEN known THEN string_split(rest, ':')[-1] END AS barcode
    FROM parts
), votes AS (
    SELECT flowcell, barcode, patient_id, count(*) AS n FROM samples
    WHERE patient_id IS NOT NULL AND flowcell IS NOT NULL GROUP BY flowcell, barcode, patient_id
), best AS (
    SELECT flowcell, barcode, any_value(n) AS support, CASE WHEN count(*) = 1 THEN any_value(patient_id) END AS patient_id
    FROM (SELECT * FROM votes QUALIFY rank() OVER (PARTITION BY flowcell, barcode ORDER BY n DESC) = 1)
    GROUP BY flowcell, barcode
), sizes AS (
    SELECT flowcell, barcode, count(DISTINCT read_id) AS n FROM samples WHERE patient_id IS NOT NULL GROUP BY flowcell, barcode
)
SELECT s.read_id, s.flowcell, s.barcode, b.patient_id, coalesce(b.support, 0) AS support, b.support / z.n AS share
FROM samples s LEFT JOIN best b ON b.flowcell = s.flowcell AND b.barcode = s.barcode
LEFT JOIN sizes z ON z.flowcell = s.flowcell AND z.barcode = s.barcode
WHERE s.patient_id IS NULL"""
)

PATIENT_PROFILE_SQL = MATCHED_READS_SQL_CTE + "SELECT * FROM profile"

PATIENT_LABEL_COUNTS_SQL = (
    MATCHED_READS_SQL_CTE + "SELECT patient_id, mutation, count(*) AS n_reads FROM matched_findings "
    "GROUP BY patient_id, mutation"
)

UNMATCHED_SERVED_READS_SQL = (
    MATCHED_READS_SQL_CTE + "SELECT * FROM served s WHERE NOT EXISTS "
    "(SELECT 1 FROM manifest m WHERE m.read_id = s.read_id)"
)

PATIENT_PRIORITY_ALERTS_SQL = (
    MATCHED_READS_SQL_CTE
    + """SELECT patient_id, CAST(rank AS INTEGER) AS rank, read_id, mutation, quality, date
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY date DESC, read_id) AS rank
      FROM matched_findings)
WHERE rank <= 3"""
)

COHORT_PREVALENCE_SQL = (
    MATCHED_READS_SQL_CTE
    + """SELECT mutation, count(DISTINCT patient_id) AS n_patients, count(*) AS n_reads,
       count(DISTINCT patient_id) / (SELECT count(*) FROM profile) AS share
FROM matched_findings GROUP BY mutation"""
)

GENE_CORRELATION_SQL = (
    MATCHED_READS_SQL_CTE
    + """, labels(label) AS (
    VALUES ('BRCA1_DEL_AG'), ('BRCA2_INS_T'), ('EGFR_L858R'), ('BRAF_V600E'),
           ('FUSION_EML4_ALK'), ('FUSION_TMPRSS2_ETV1')
), counts AS (
    SELECT p.patient_id, l.label,
           (SELECT count(*) FROM matched m WHERE m.patient_id = p.patient_id AND m.mutation = l.label) AS n
    FROM profile p CROSS JOIN labels l
)
SELECT a.label AS mutation_a, b.label AS mutation_b,
       count(*) FILTER (WHERE a.n > 0 AND b.n > 0) AS patients_both,
       CASE WHEN count(*) < 2 OR var_pop(a.n) = 0 OR var_pop(b.n) = 0 THEN NULL ELSE corr(a.n, b.n) END
           AS correlation
FROM counts a JOIN counts b ON a.patient_id = b.patient_id AND a.label < b.label
GROUP BY a.label, b.label"""
)
