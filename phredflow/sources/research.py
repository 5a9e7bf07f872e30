"""SQL of researchers' own over an existing lake and the patient manifest."""

from pyspark.sql import DataFrame, SparkSession

from phredflow.schemas import READ_MANIFEST
from phredflow.sources.lake import read_lake

# When each patient's reads carried which finding, over the lake's whole history.
FINDINGS_HISTORY = """
SELECT patient_id, mutation_detected,
       min(processing_date) AS first_date, max(processing_date) AS last_date,
       count(DISTINCT processing_date) AS n_days, count(DISTINCT read_id) AS n_reads
FROM lake JOIN manifest USING (read_id)
WHERE patient_id IS NOT NULL AND mutation_detected <> 'NONE'
GROUP BY patient_id, mutation_detected
"""


def _own_session(spark: SparkSession) -> SparkSession:
    """A session with the same settings and no views, so that no view of another user is seen or replaced."""
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if own.conf.isModifiable(name):
            own.conf.set(name, value)
    return own


def research_sql(spark: SparkSession, lake_path: str, manifest_path: str, statement: str = FINDINGS_HISTORY) -> DataFrame:
    """The rows of any SELECT statement over the tables `lake` and `manifest`.

    Both are read where they are. The lake has the columns of processed reads, the manifest
    `read_id` and `patient_id`, null and repeated rows included. Conditions on
    `processing_date` and `mutation_detected`, also those that come from a join with a small
    table, select the partitions that are read. Only queries run: a statement that would change
    or drop something is refused as a syntax error.
    """
    own = _own_session(spark)
    read_lake(own, lake_path).createOrReplaceTempView("lake")
    own.read.schema(READ_MANIFEST).parquet(manifest_path).createOrReplaceTempView("manifest")
    return own.sql(f"SELECT * FROM (\n{statement.strip().removesuffix(';')}\n)")
