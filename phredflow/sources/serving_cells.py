"""Scan of the keyed serving table's cell export: latest cell per qualifier, typed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phredflow.functions import decode_utf8
from phredflow.panel import ABSENT_LABEL

FAMILY = "cf1"

NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _latest_cell(qualifier: str):
    hit = (F.col("family") == FAMILY) & (F.col("qualifier") == qualifier)
    return F.max(F.when(hit, F.struct("version", "value")))["value"]


def _served() -> dict[str, Column]:
    """mutation, quality and date from the cells m, q and d, with defaults for absent ones.

    A quality that is not a decimal number fails the job, whatever the session's cast mode.
    """
    quality = F.regexp_replace(decode_utf8(F.col("q")), r"(?U)^\s+|\s+$", "")
    number = F.when(quality.isNull() | quality.rlike(NUMBER), quality.cast("double")).otherwise(
        F.raise_error(F.concat(F.lit("quality cell is not a number: "), quality)).cast("double")
    )
    return {
        "mutation": F.coalesce(decode_utf8(F.col("m")), F.lit(ABSENT_LABEL)),
        "quality": F.coalesce(number, F.lit(0.0)),
        "date": F.coalesce(decode_utf8(F.col("d")), F.lit("")),
    }


def serving_scan(cells: DataFrame) -> DataFrame:
    """One row per row key with any cell: (read_id, mutation, quality, date).

    Each qualifier takes its own newest version, so a partial newer version leaves
    older cells current. Absent cells default to 'Unknown', 0.0 and ''.
    """
    latest = cells.groupBy("row_key").agg(
        _latest_cell("mutation").alias("m"),
        _latest_cell("quality").alias("q"),
        _latest_cell("date").alias("d"),
    )
    return latest.select(
        decode_utf8(F.col("row_key")).alias("read_id"), *[column.alias(name) for name, column in _served().items()]
    )


def serving_history(cells: DataFrame) -> DataFrame:
    """Every state each read was served in: (read_id, valid_from, valid_to, mutation, quality, date).

    A state holds from the version that brings it to the next one that changes it; the current one
    has no end. A version of cells that are not served changes nothing, but a read's first version
    starts its first state. Rows are ordered within one row key only.
    """
    cell = lambda name: F.max(F.when((F.col("family") == FAMILY) & (F.col("qualifier") == name), F.col("value")))
    versions = cells.groupBy("row_key", "version").agg(cell("mutation").alias("m"), cell("quality").alias("q"), cell("date").alias("d"))
    order = Window.partitionBy("row_key").orderBy("version")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = versions.select("row_key", "version", *[F.last(name, ignorenulls=True).over(so_far).alias(name) for name in "mqd"])
    states = known.select("row_key", "version", F.struct(*[column.alias(name) for name, column in _served().items()]).alias("state"))
    changes = states.withColumn("before", F.lag("state").over(order)).where(~F.col("before").eqNullSafe(F.col("state")))
    return changes.select(
        decode_utf8(F.col("row_key")).alias("read_id"), F.col("version").alias("valid_from"), F.lead("version").over(order).alias("valid_to"), "state.*"
    )


def retracted_findings(cells: DataFrame) -> DataFrame:
    """Row keys whose newest mutation cell is NONE while an older one held a finding."""
    mut = cells.filter((F.col("family") == FAMILY) & (F.col("qualifier") == "mutation")).select(
        "row_key", "version", decode_utf8(F.col("value")).alias("label")
    )
    finding = ~F.col("label").isin("NONE", ABSENT_LABEL)
    per_key = mut.groupBy("row_key").agg(
        F.max(F.struct("version", "label")).alias("cur"),
        F.max(F.when(finding, F.struct("version", "label"))).alias("fnd"),
    )
    return per_key.filter(
        (F.col("cur.label") == "NONE") & F.col("fnd").isNotNull() & (F.col("fnd.version") < F.col("cur.version"))
    ).select(
        decode_utf8(F.col("row_key")).alias("read_id"),
        F.col("fnd.label").alias("retracted_mutation"),
        F.col("fnd.version").alias("retracted_version"),
        F.col("cur.version").alias("current_version"),
    )
