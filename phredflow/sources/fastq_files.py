"""Landed FASTQ files: decompression, line splitting and four-line record framing.

Input rows have the binaryFile schema (path, modificationTime, length, content),
whether they come from `spark.read.format("binaryFile")`, a file stream of a
landing folder, or a table holding such rows. Each file is framed inside the task
that holds it: lines become an array and records are cut from it by position,
with no shuffle. Such a row holds at most 2 GB; `folder_records` reads files of any
size from a folder, cut into splits by line.
"""

import gzip

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from phredflow.functions import decode_utf8

RECORD_COLUMNS = ["path", "record_no", "read_id", "dna_sequence", "quality_string"]
RECORD_SCHEMA = "path string, record_no bigint, read_id string, dna_sequence string, quality_string string"
REJECT_COLUMNS = ["path", "n_lines", "n_records", "leftover", "first_line"]


def _gunzip_batch(content: pd.Series) -> pd.Series:
    """Decompress gzip content (all members of a multi-member file)."""
    return content.map(lambda b: None if b is None else gzip.decompress(b))


def gunzip(content):
    """Column of decompressed bytes; an Arrow-batched UDF built when first used."""
    return pandas_udf(_gunzip_batch, "binary")(content)


def file_text(files: DataFrame) -> DataFrame:
    """Add `text`: file content as UTF-8, gunzipped first when the path ends in .gz."""
    is_gz = F.col("path").endswith(".gz")
    gz = files.filter(is_gz).withColumn("_bytes", gunzip(F.col("content")))
    plain = files.filter(~is_gz).withColumn("_bytes", F.col("content"))
    return (
        gz.unionByName(plain)
        .withColumn("text", decode_utf8(F.col("_bytes")))
        .drop("_bytes", "content")
    )


def file_lines(files: DataFrame) -> DataFrame:
    """Add `lines`: lines ending at LF or CRLF, the final break optional; empty file → []."""
    text = F.col("text")
    body = F.regexp_replace(text, r"\r?\n\z", "")
    lines = F.when((text == "") | text.isNull(), F.array().cast("array<string>")).otherwise(
        F.split(body, r"\r?\n", -1)
    )
    return file_text(files).withColumn("lines", lines).drop("text")


def _n_records():
    return F.floor(F.size(F.col("lines")) / 4).cast("bigint")


def records_from_lines(lined: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per complete four-line record; record_no counts from 1 per file."""
    keep = keep or []
    n = _n_records()

    def record(i):
        return F.struct(
            (i + 1).cast("bigint").alias("record_no"),
            F.get(F.col("lines"), i * 4).alias("read_id"),
            F.get(F.col("lines"), i * 4 + 1).alias("dna_sequence"),
            F.get(F.col("lines"), i * 4 + 3).alias("quality_string"),
        )

    recs = F.when(n > 0, F.transform(F.sequence(F.lit(0), (n - 1).cast("int")), record))
    return lined.select("path", *keep, F.explode(recs).alias("r")).select(
        "path", *keep, "r.record_no", "r.read_id", "r.dna_sequence", "r.quality_string"
    )


def rejects_from_lines(lined: DataFrame) -> DataFrame:
    """Files whose line count is not a multiple of four, with the incomplete group."""
    n_lines = F.size(F.col("lines")).cast("bigint")
    n = _n_records()
    return lined.filter(n_lines % 4 != 0).select(
        "path",
        n_lines.alias("n_lines"),
        n.alias("n_records"),
        (n_lines % 4).cast("int").alias("leftover"),
        F.get(F.col("lines"), (n * 4).cast("int")).alias("first_line"),
    )


def fastq_records(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return records_from_lines(file_lines(files), keep)


def fastq_rejects(files: DataFrame) -> DataFrame:
    return rejects_from_lines(file_lines(files))


def folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the files in a folder with their place in the file: `path`, `line_no` from 0, `line`.

    Spark cuts plain files into splits and decompresses gzip files as a stream, so no task
    holds a whole file. Each split's lines are counted first, which tells where the lines
    of the next one start.
    """
    found = (
        spark.read.option("lineSep", "\n").text(folder)
        .select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"))
        .withColumn("seq", F.monotonically_increasing_id())
    )
    # One row per split; ids of a split's lines follow each other.
    splits = found.groupBy("path", "split").agg(F.min("seq").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("path").orderBy("split")) - F.col("n")
    starts = splits.select("path", "split", (before - F.col("first")).alias("shift"))
    line = F.regexp_replace(decode_utf8(F.col("value").cast("binary")), r"\r\z", "")
    return found.join(starts, ["path", "split"]).select("path", (F.col("seq") + F.col("shift")).alias("line_no"), line.alias("line"))


def folder_records(spark: SparkSession, folder: str) -> DataFrame:
    """Complete four-line records of the files in a folder; record_no counts from 1 per file."""
    nth = F.col("line_no") % 4
    records = folder_lines(spark, folder).groupBy("path", (F.floor(F.col("line_no") / 4) + 1).alias("record_no")).agg(
        F.count(F.lit(1)).alias("n"),
        *(F.max(F.when(nth == i, F.col("line"))).alias(name) for i, name in ((0, "read_id"), (1, "dna_sequence"), (3, "quality_string"))),
    )
    return records.where("n = 4").select(*RECORD_COLUMNS)
