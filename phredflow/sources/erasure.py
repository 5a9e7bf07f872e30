"""Erasing a patient's reads from the raw archive, the lake and the serving table."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phredflow.functions import first_line, payload_lines
from phredflow.operators.qc import mutation_only_feed
from phredflow.operators.serving import latest_store_rows, to_store_rows
from phredflow.schemas import MESSAGE_KEY
from phredflow.session import run_folder
from phredflow.sources.revisions import RevisedTable
from phredflow.sources.serving_store import ServingTable


def plain_read_id(line: Column) -> Column:
    """A read id without surrounding spaces, tabs and carriage returns, and without its '@'."""
    return F.regexp_replace(F.btrim(line, F.lit(" \t\r")), "^@", "")


def reads_of(manifest: DataFrame, patient_ids: Iterable[int]) -> DataFrame:
    """Plain ids, as `line`, of all reads that the manifest maps to one of the patients, whoever else shares them."""
    wanted = manifest.where(F.col("patient_id").isin(*patient_ids)).select(plain_read_id(F.col("read_id")).alias("line"))
    return wanted.where("line != ''").distinct()


# A line is common if at least one in so many lines is equal to it.
COMMON_LINE = 1000


def lines_among(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of `lines` whose `line` is wanted, however many rows share a line.

    A join gathers equal lines in one task, and nearly every message has the line '+'. So the few
    common lines are looked up once each, and their rows need no join. Which lines count as common
    changes the work, not the result.
    """
    line = F.col("line")
    found = lines.agg(F.count("line"), F.expr(f"approx_top_k(line, {COMMON_LINE}, {10 * COMMON_LINE})")).first()
    common = [top["item"] for top in found[1] or [] if top["count"] * COMMON_LINE >= found[0]]
    wanted_common = [row.line for row in wanted.where(line.isin(common)).distinct().collect()]
    rare = lines.where(~line.isin(common)).join(wanted, "line", "left_semi")
    return rare.unionByName(lines.where(line.isin(wanted_common))) if wanted_common else rare


def _messages_with(archive: DataFrame, wanted: DataFrame) -> DataFrame:
    """Archived messages, and their files, that name a wanted read in any of their lines."""
    # Lines longer than every wanted id, as most bases and qualities are, need no lookup.
    longest = wanted.agg(F.max(F.length("line"))).first()[0] or 0
    lines = archive.select(*MESSAGE_KEY, "file", F.explode(payload_lines(F.col("raw_fastq"))).alias("line"))
    named = lines.withColumn("line", plain_read_id(F.col("line"))).where(F.length("line") <= longest)
    return lines_among(named, wanted).select(*MESSAGE_KEY, "file").distinct()


def erase_reads(spark: SparkSession, wanted: DataFrame, archive: RevisedTable, lake: RevisedTable, serving: ServingTable) -> int:
    """Erase every message that names a wanted read from all three stores; returns how many there were.

    Only files that hold such messages are written again. A served read whose latest message goes
    is served from the messages left in the lake, and older versions of its row go too. The
    archive, which tells the messages, comes last: after a failure, the same call finishes the
    work. When nothing is found, nothing is written.

    No current file holds an erased read afterwards. The files replaced are left to the owner of
    the storage to delete: `RevisedTable.replaced_files` names them, and of the serving table
    everything but the current snapshot and newer batches can go.
    """
    found = f"{run_folder(spark, 'erasure')}/messages"
    _messages_with(archive.read(spark), wanted).write.parquet(found)
    messages = spark.read.parquet(found)
    erased = messages.select(*MESSAGE_KEY)
    n_erased = erased.count()
    if not n_erased:
        return 0

    def without_erased(rows: DataFrame) -> DataFrame:
        return rows.join(erased, MESSAGE_KEY, "left_anti")

    lake.rewrite(spark, lake.read(spark).join(erased, MESSAGE_KEY, "left_semi").select("file"), without_erased)

    stored = serving.store_rows(spark)
    changed = stored.join(erased, MESSAGE_KEY, "left_semi").select("read_id").distinct()
    if not changed.isEmpty():
        left = mutation_only_feed(lake.read(spark), serving.mutations_only).join(changed, "read_id", "left_semi")
        serving.replace_rows(spark, lambda rows: rows.join(changed, "read_id", "left_anti").unionByName(to_store_rows(left)))

    archive.rewrite(spark, messages.select("file"), without_erased)
    return n_erased


def stored_messages(spark: SparkSession, archive: RevisedTable, lake: RevisedTable, serving: ServingTable) -> DataFrame:
    """Each archived message with its first line, and whether the lake and the serving table have a row from it."""
    in_lake = lake.read(spark).select(*MESSAGE_KEY, F.lit(True).alias("in_lake"))
    served = latest_store_rows(serving.store_rows(spark)).select(*MESSAGE_KEY, F.lit(True).alias("served"))
    rows = archive.read(spark).select(*MESSAGE_KEY, first_line(F.col("raw_fastq")).alias("read_id"))
    for part in (in_lake, served):
        rows = rows.join(part, MESSAGE_KEY, "left")
    return rows.select(*MESSAGE_KEY, "read_id", *(F.coalesce(name, F.lit(False)).alias(name) for name in ("in_lake", "served")))
