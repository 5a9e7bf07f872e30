"""Mixing document sources to target weights, with DataFrame functions only."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phredflow.llm.store import settle

#: Weights of the sources in code point order, repeating; null comes last.
WEIGHTS = (5.0, 2.0, 1.0)

#: A document is taken so often at most.
MAX_EPOCHS = 3

#: Equal blocks that each source is cut into.
BLOCKS = 4096

#: The output is dealt to 2 ** SPLITS shards.
SPLITS = 6

SEED = 20


def _uniform(*parts: Column | int) -> Column:
    """A number in (0, 1) that depends only on ``parts``."""
    mixed = F.xxhash64(*(part if isinstance(part, Column) else F.lit(part) for part in parts))
    return (F.shiftrightunsigned(mixed, 11) + 0.5) / float(1 << 53)


def _log_factorial(n: Column) -> Column:
    """Stirling's series from n + 8 on, brought back to n."""
    x = n + 8.0
    series = (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x)
    return series - F.log(reduce(lambda a, b: a * b, [n + float(i) for i in range(1, 8)]))


def _hypergeometric(marked: Column, others: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``drawn`` items are marked, as the inverse of the distribution at ``uniform``."""
    choose = lambda n, k: _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    all_ways = choose(marked + others, drawn)
    least, most = F.greatest(F.lit(0).cast("bigint"), drawn - others), F.least(marked, drawn)
    start = F.struct(F.lit(0.0).alias("below"), least.alias("k"))
    add = lambda at, k: F.when(at["below"] < uniform, F.struct((at["below"] + F.exp(choose(marked, k) + choose(others, drawn - k) - all_ways)).alias("below"), k.alias("k"))).otherwise(at)
    return F.aggregate(F.sequence(least, most), start, add, lambda at: at["k"])


def _split(quotas: Column, shard: Column, level: int, seed: int) -> Column:
    """The part of each source's blocks that goes to the left half: a multivariate hypergeometric draw."""
    total = F.aggregate(quotas, F.lit(0).cast("bigint"), lambda n, q: n + q)
    start = F.struct(total.alias("rest"), F.floor(total / 2).alias("free"), F.array().cast("array<bigint>").alias("taken"))

    def draw(at: Column, quota: Column) -> Column:
        others = at["rest"] - quota
        taken = _hypergeometric(quota, others, at["free"], _uniform(seed, level, shard, F.size(at["taken"])))
        grown = F.transform(F.array(taken), lambda k: F.struct(others.alias("rest"), (at["free"] - k).alias("free"), F.concat(at["taken"], F.array(k)).alias("taken")))
        return grown[0]

    return F.aggregate(quotas, start, draw, lambda at: at["taken"])


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words that each source gives: ``source, source_size, target``.

    The sources share the words of all of them by weight. None gives over ``max_epochs`` times its
    own; what is over is shared again by weight. Sorted by that limit per unit of weight, a source
    is at its limit if its share of what earlier ones leave exceeds it.
    """
    # One row per source from here on.
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    limits = ranked.withColumns({"weight": weight, "limit": max_epochs * F.col("source_size").cast("double")})
    order = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    left = F.sum("source_size").over(Window.partitionBy()) - (F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("limit"))
    share = limits.withColumn("share", left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    level = F.max("share").over(Window.partitionBy())
    return share.select("source", "source_size", F.least("limit", F.col("weight") * level).alias("target"))


def _draws(targets: DataFrame, blocks: int, splits: int, seed: int) -> DataFrame:
    """The drawn blocks: ``source, block, epoch, shard``.

    Each node of a binary tree over the shards splits its sources' block quotas between its two
    halves, so every shard knows exactly how many blocks it gets of each source. The shards then
    take their numbers in turn from each source's blocks, permuted anew in every epoch.
    """
    quota = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * blocks)).otherwise(0).cast("bigint")
    nodes = targets.agg(F.sort_array(F.collect_list(F.struct(F.col("source").isNull().alias("last"), "source", quota.alias("quota")))).alias("sources"))
    nodes = nodes.select(F.col("sources")["source"].alias("sources"), F.col("sources")["quota"].alias("quotas"), F.lit(0).cast("bigint").alias("shard"))
    for level in range(splits):
        halves = nodes.withColumn("left", _split(F.col("quotas"), F.col("shard"), level, seed))
        right = F.zip_with("quotas", "left", lambda q, k: q - k)
        halves = halves.select("sources", "shard", F.posexplode(F.array("left", right)).alias("half", "quotas"))
        nodes = halves.select("sources", "quotas", (F.col("shard") * 2 + F.col("half")).alias("shard"))
    counts = nodes.select("shard", F.explode(F.arrays_zip("sources", "quotas")).alias("of")).select("shard", F.col("of")["sources"].alias("source"), F.col("of")["quotas"].alias("n"))
    end = F.sum("n").over(Window.partitionBy("source").orderBy("shard"))
    numbers = counts.withColumn("end", end).where("n > 0").select("shard", "source", F.explode(F.sequence(F.col("end") - F.col("n"), F.col("end") - 1)).alias("number"))
    numbers = numbers.select("shard", "source", F.floor(F.col("number") / blocks).alias("epoch"), (F.col("number") % blocks).alias("nth"))
    epochs = F.floor((quota + blocks - 1) / blocks)
    every = targets.where(epochs > 0).select("source", F.explode(F.sequence(F.lit(0).cast("bigint"), epochs - 1)).alias("epoch")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    nth = F.row_number().over(Window.partitionBy("source", "epoch").orderBy(F.xxhash64(F.lit(seed), "source", "epoch", "block"), "block")) - 1
    permuted = every.withColumn("nth", nth)
    same = permuted["source"].eqNullSafe(numbers["source"]) & (permuted["epoch"] == numbers["epoch"]) & (permuted["nth"] == numbers["nth"])
    return permuted.join(numbers, same).select(permuted["source"], "block", permuted["epoch"], "shard")


def _words() -> Column:
    """Words of the text; null has none."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _placed(documents: DataFrame, seed: int, drawn_by: str) -> DataFrame:
    """Each document's place in a random order of its source: ``doc_id, source, size, start``, in words.

    The order is summed in 4,096 slices per source first, so a large source is no single task.
    """
    sized = settle(documents.select("doc_id", "source", _words().alias("size"), F.xxhash64(F.lit(seed), drawn_by).alias("order")), "document-sizes")
    sized = sized.withColumn("slice", F.shiftrightunsigned("order", 52))
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("n"))
    slices = slices.withColumn("before", F.sum("n").over(Window.partitionBy("source").orderBy("slice")) - F.col("n"))
    within = F.sum("size").over(Window.partitionBy("source", "slice").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rows = sized.withColumn("within", within).alias("d")
    joined = rows.join(slices.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.slice") == F.col("s.slice")))
    return joined.select("doc_id", "d.source", "size", (F.col("before") + F.col("within")).alias("start"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, blocks: int = BLOCKS, splits: int = SPLITS, seed: int = SEED, drawn_by: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Mix all sources to their target weights, measured in words.

    Gives the documents, ``doc_id, source, size, source_size, target, taken``, and the mix: ``shard``
    (of 2 ** ``splits``), ``place`` (the random order within it), ``doc_id``, ``epoch``,
    ``first_word`` and ``n_words``. A source is cut into ``blocks`` blocks of equal length, so it
    comes within half a block of its target and a document may be taken in parts. Null text has no
    words and null is a source of its own; rows that repeat an id are documents of their own.
    A document's place in the random order of its source follows from its ``drawn_by`` column. Columns
    besides that, ``doc_id``, ``text`` and ``source`` are not read. Reruns give the same mix.
    """
    placed = settle(_placed(documents, seed, drawn_by), "placed-documents")
    targets = settle(source_targets(placed, weights, max_epochs), "source-targets")
    draws = settle(_draws(targets, blocks, splits, seed), "drawn-blocks")
    known = placed.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))).select("doc_id", "d.source", "size", "start", "source_size", "target")
    bound = lambda block: F.floor(block * F.col("source_size") / blocks)
    first = F.floor(F.col("start") * blocks / F.col("source_size")).cast("int")
    last = F.least(F.lit(blocks - 1), F.floor((F.col("start") + F.col("size")) * blocks / F.col("source_size")).cast("int"))
    parts = known.where("size > 0").withColumn("block", F.explode(F.sequence(F.greatest(F.lit(0), first - 1), last)))
    parts = parts.withColumns({"from": F.greatest("start", bound(F.col("block"))), "to": F.least(F.col("start") + F.col("size"), bound(F.col("block") + 1))}).where("`from` < `to`")
    mixed = parts.alias("p").join(draws.alias("w"), F.col("p.source").eqNullSafe(F.col("w.source")) & (F.col("p.block") == F.col("w.block")))
    mix = mixed.select("shard", F.xxhash64(F.lit(seed), "doc_id", "epoch", "from").alias("place"), "doc_id", "p.source", "start", "epoch", (F.col("from") - F.col("start")).alias("first_word"), (F.col("to") - F.col("from")).alias("n_words"))
    taken = mix.groupBy("source", "start").agg(F.sum("n_words").alias("taken"))
    same = F.col("k.source").eqNullSafe(F.col("n.source")) & (F.col("k.start") == F.col("n.start")) & (F.col("k.size") > 0)
    totals = known.alias("k").join(taken.alias("n"), same, "left").select("doc_id", "k.source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))
    return totals, mix.drop("source", "start")


def mixed_documents(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, blocks: int = BLOCKS, splits: int = SPLITS, seed: int = SEED) -> DataFrame:
    """``documents`` as a mix of whole documents takes them: each row as often as its block is drawn.

    Here a hash of id and text deals each source's documents into its blocks, so texts stay whole
    and sources come near their targets, within about a hundredth if they have many documents.
    The drawn blocks are one short row per source; texts are joined with those rows only and
    stay where they are. Documents without words are in no mix, null is a source of its own, and
    rows that repeat an id and text are taken together. All columns stay.
    """
    targets = settle(source_targets(documents.select("source", _words().alias("size")), weights, max_epochs), "source-targets")
    drawn = _draws(targets, blocks, splits, seed).groupBy("source", "block").agg(F.count("*").alias("n")).alias("d")
    every = targets.select("source", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")).alias("e")
    same = F.col("e.source").eqNullSafe(F.col("d.source")) & (F.col("e.block") == F.col("d.block"))
    times = every.join(drawn, same, "left").groupBy("e.source").agg(F.array_sort(F.collect_list(F.struct("e.block", F.coalesce("n", F.lit(0)).cast("int").alias("n")))).alias("blocks"))
    times = settle(times.select(F.col("source").alias("of"), F.col("blocks")["n"].alias("times")), "taken-blocks")
    rows = documents.select(F.struct("*").alias("row")).where(F.col("row.text").rlike(r"[^\x20\x09-\x0D]"))
    block = F.pmod(F.xxhash64(F.lit(seed), "row.doc_id", "row.text"), F.lit(blocks)).cast("int")
    taken = rows.join(times, F.col("row.source").eqNullSafe(F.col("of")))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.get("times", block)))).select("row.*")
