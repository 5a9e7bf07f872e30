"""Parquet tables of which single files are rewritten while others read them.

Files of the source folder stay as they were written. A revision writes the new rows beside
them, then lists the files it replaces; the end marker that Spark puts next to that list
publishes both at once, so readers see a table before or after a revision, never in between.
Replaced files are left in place, as readers may still use them: `replaced_files` names them for
whoever may delete them.
"""

import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from phredflow.session import children, exists, plain_path

# Name of the file that a row comes from.
FILE = "_metadata.file_path AS file"


class RevisedTable:
    """The partitioned Parquet table at `source` with its revisions under `root`."""

    def __init__(self, source: str, root: str, schema: StructType, partitions: list[str]):
        self.source, self.root = source.rstrip("/"), root.rstrip("/")
        self.schema, self.partitions = schema, partitions

    def revisions(self, spark: SparkSession) -> list[str]:
        """Published revisions, in no order."""
        lists = f"{self.root}/replaced"
        return [name for name in children(spark, lists) if exists(spark, f"{lists}/{name}/_SUCCESS")]

    def replaced_files(self, spark: SparkSession) -> DataFrame:
        """Files of the source and of revisions that are no longer part of the table."""
        paths = [f"{self.root}/replaced/{name}" for name in self.revisions(spark)]
        return spark.read.schema("file string").parquet(*paths) if paths else spark.createDataFrame([], "file string")

    def files(self, spark: SparkSession, appended: bool = True) -> DataFrame:
        """Current files; without `appended`, only those that revisions wrote. No file is opened for it."""
        folders = [f"{self.root}/data/{name}" for name in self.revisions(spark)] + [self.source] * appended
        found = spark.createDataFrame([], "file string")
        for folder in folders:
            listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folder)
            found = found.unionByName(listed.selectExpr(FILE))
        return found.join(self.replaced_files(spark), "file", "left_anti")

    def rows_of(self, spark: SparkSession, files: list[str]) -> DataFrame:
        """The table's columns and `file` for the given current files."""
        rows = spark.createDataFrame([], self.schema).withColumn("file", F.lit(None).cast("string"))
        names = sorted(unquote(name) for name in files)
        revised = [name for name in names if f"{plain_path(self.root)}/data/" in name]
        for base, part in ((self.source, sorted(set(names) - set(revised))), (f"{self.root}/data", revised)):
            if part:
                read = spark.read.schema(self.schema).option("basePath", base).parquet(*part)
                rows = rows.unionByName(read.selectExpr(*(f"`{name}`" for name in self.schema.names), FILE))
        return rows

    def read(self, spark: SparkSession, appended: bool = True) -> DataFrame:
        """The table's rows with the name of their `file`."""
        return self.rows_of(spark, [row.file for row in self.files(spark, appended).collect()])

    def rewrite(self, spark: SparkSession, files: DataFrame, change: Callable[[DataFrame], DataFrame], rows_per_file: int = 5_000_000) -> str | None:
        """Replace current `files` by what `change` makes of their rows; returns the revision, or None without files."""
        names = [row.file for row in files.select("file").distinct().collect()]
        if not names:
            return None
        revision = f"revision={uuid.uuid4().hex[:12]}"
        (
            change(self.rows_of(spark, names))
            .select(*self.schema.names)
            .hint("rebalance", *self.partitions)
            .sortWithinPartitions(*self.partitions)
            .write.option("maxRecordsPerFile", rows_per_file)
            .partitionBy(*self.partitions)
            .parquet(f"{self.root}/data/{revision}")
        )
        spark.createDataFrame([(name,) for name in names], "file string").coalesce(1).write.parquet(f"{self.root}/replaced/{revision}")
        return revision
