"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phredflow.session import run_folder


def settle(rows: DataFrame, job: str) -> DataFrame:
    """Write ``rows`` to a new table in the shared folder and read it from there.

    What follows starts from the written files, so a lost executor costs its own tasks and not
    the steps before, and steps that use the rows twice do not make them twice.
    """
    path = run_folder(rows.sparkSession, job)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def settle_numbered(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` settled as ``row_id, row``: a number of its own for each, even where ids repeat or are null."""
    return settle(rows.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row")), job)
