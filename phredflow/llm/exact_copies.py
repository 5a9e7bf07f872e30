"""Exact copies of whole texts, found by naming their blocks with integers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phredflow.llm.store import settle, settle_numbered

#: Bytes of normalised text in a block.
BLOCK_BYTES = 1 << 16

#: Characters that do not count when texts are compared.
IGNORED = " \t\n\x0b\x0c\r"


def _blocks(documents: DataFrame, block_bytes: int, seed: int) -> DataFrame:
    """One row per block, with an address of 128 bits that equal blocks share."""
    original = F.coalesce("text", F.lit(""))
    # As a generated column the content is made once, not again for every block cut from it.
    texts = documents.select("doc_id", F.length(original).cast("bigint").alias("n_chars"), F.explode(F.array(F.translate(original, IGNORED, "").cast("binary"))).alias("content"))
    last = F.greatest(F.lit(0), F.floor((F.octet_length("content") - 1) / block_bytes).cast("int"))
    texts = texts.withColumns({"text_sha256": F.sha2("content", 256), "n_blocks": last + 1})
    cut = F.transform(F.sequence(F.lit(0), F.col("n_blocks") - 1), lambda i: F.substring("content", i * block_bytes + 1, F.lit(block_bytes)))
    rows = texts.select("doc_id", "n_chars", "text_sha256", "n_blocks", F.posexplode(cut).alias("place", "block"))
    return rows.withColumns({name: F.xxhash64(F.lit(2 * seed + i), "block") for i, name in enumerate(("high", "low"))})


def _names(keys: DataFrame, *columns: str) -> DataFrame:
    """Integer names of the distinct keys, by their sorted place in their partition."""
    return keys.select(*columns).distinct().sortWithinPartitions(*columns).withColumn("name", F.monotonically_increasing_id())


def name_texts(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Give equal normalised texts, and only those, the same ``n_blocks`` and ``name``.

    Distinct blocks are sorted and numbered. Then each text's neighbouring names are paired and
    the distinct pairs numbered in turn, until one name is left per text. Whole blocks are
    compared when they are numbered, after copies are combined in each task; texts look their
    names up by address. Should two different blocks share an address, new ones are drawn.
    """
    for seed in range(100):
        blocks = _blocks(documents, block_bytes, seed)
        distinct = blocks.select("high", "low", "block").distinct().select("high", "low")
        names = settle(distinct.sortWithinPartitions("high", "low").withColumn("name", F.monotonically_increasing_id()), "block-names")
        if names.count() == names.select("high", "low").distinct().count():
            break
    whole = ["doc_id", "n_chars", "text_sha256", "n_blocks"]
    named = settle(blocks.drop("block").join(names, ["high", "low"]).select(*whole, "place", "name"), "named-blocks")
    done, left = named.where("n_blocks = 1").drop("place"), named.where("n_blocks > 1")
    width = left.agg(F.max("n_blocks")).first()[0] or 1
    while width > 1:
        side = F.col("place") % 2
        pairs = left.groupBy(*whole, F.floor(F.col("place") / 2).alias("place")).agg(
            F.max(F.when(side == 0, F.col("name"))).alias("first"), F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("second"), F.count(F.when(side == 0, 1)).alias("rows")
        )
        left = pairs.join(_names(pairs, "first", "second"), ["first", "second"])
        # Rows that repeat a whole document met in one pair; each is a row again.
        left = settle(left.select(*whole, "place", "name", F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int")))).drop("col"), "named-pairs")
        width = -(-width // 2)
    return done.unionByName(left.drop("place"))


def exact_copies(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Which row stays for every document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical without white space; null counts as empty. Of equal
    texts, the one with the most code points stays, then the smallest ``doc_id``. ``doc_id``
    identifies a document: rows that repeat both id and text each count in ``group_size``, and
    stay or go together. Columns besides ``doc_id`` and ``text`` are not read.
    """
    named = settle(name_texts(documents, block_bytes), "named-texts")
    groups = named.groupBy("n_blocks", "name").agg(F.count("*").alias("group_size"), F.min(F.struct(-F.col("n_chars"), "doc_id"))["doc_id"].alias("keep_id"))
    # From written files, Spark can split the rows of a large group over several join tasks.
    groups = settle(groups.where("group_size > 1"), "copy-groups")
    keep_id: Column = F.coalesce("keep_id", "doc_id")
    return named.join(groups, ["n_blocks", "name"], "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"), (keep_id == F.col("doc_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(documents: DataFrame) -> DataFrame:
    """One row of each group of equal texts, chosen like in ``exact_copies``; all columns stay as they are.

    Rows that repeat a whole document, id included, are copies like others.
    """
    rows = settle_numbered(documents, "numbered-documents")
    named = rows.select(F.struct("row.doc_id", "row_id").alias("doc_id"), "row.text")
    gone = settle(exact_copies(named).where("not kept").select("doc_id.row_id"), "copies")
    return rows.join(gone, "row_id", "left_anti").select("row.*")
