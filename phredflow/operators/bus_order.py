"""Arrival-order checks on the bus: messages far behind what their partition delivered."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phredflow.functions import utc_date
from phredflow.functions.fastq import MICROS_PER_DAY
from phredflow.schemas import MESSAGE_KEY

# Offsets per block of the two-level running maximum.
OFFSET_BLOCK = 1 << 20

HOUR_US = 3_600_000_000


def with_prior_max(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Distinct messages with `prior_max`, the greatest timestamp that their bus partition delivered before.

    The running maximum per (topic, partition) in offset order is computed in two
    levels so no bus partition's history lands in one task: a window within each
    block of `block` offsets, plus the maximum of all earlier blocks from a small
    per-block table.
    """
    msgs = messages.select(*MESSAGE_KEY, "timestamp").dropDuplicates(MESSAGE_KEY)
    msgs = msgs.withColumn("_blk", F.floor(F.col("offset") / block))
    within = Window.partitionBy("topic", "partition", "_blk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    blocks = msgs.groupBy("topic", "partition", "_blk").agg(F.max("timestamp").alias("_bmax"))
    earlier = Window.partitionBy("topic", "partition").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("topic", "partition", "_blk", F.max("_bmax").over(earlier).alias("_before"))
    ranked = msgs.withColumn("_inblk", F.max("timestamp").over(within)).join(blocks, ["topic", "partition", "_blk"])
    return ranked.select(*MESSAGE_KEY, "timestamp", F.greatest("_inblk", "_before").alias("prior_max"))


def late_rows(messages: DataFrame, delay_us: int = HOUR_US, block: int = OFFSET_BLOCK) -> DataFrame:
    """Messages whose timestamp lies more than `delay_us` behind the greatest earlier one of their partition."""
    lateness = F.unix_micros("prior_max") - F.unix_micros("timestamp")
    return with_prior_max(messages, block).withColumn("lateness_us", lateness).filter(F.col("lateness_us") > delay_us)


def late_row_drops(messages: DataFrame, delay_us: int = HOUR_US, block: int = OFFSET_BLOCK) -> DataFrame:
    """Messages that daily windows drop as later than the watermark, when each day's arrivals are one micro-batch.

    A message arrives when its bus partition first reaches a timestamp as great as its own, as no
    partition delivers before the messages at smaller offsets. The watermark before a batch is the
    greatest timestamp of all earlier batches less the delay; a message is dropped when its UTC
    day had ended by then. Every other message counts in its day's window, so for each day,
    counted and dropped messages together are all its distinct messages.
    """
    day = F.floor(F.unix_micros("timestamp") / MICROS_PER_DAY)
    arrived = with_prior_max(messages, block).select(
        *MESSAGE_KEY, "timestamp", F.timestamp_micros(day * MICROS_PER_DAY).alias("window_start"), utc_date(F.greatest("prior_max", "timestamp")).alias("batch_date")
    )
    # One row per day of arrivals, and so small enough for one task and for every task.
    days = arrived.groupBy("batch_date").agg(F.max("timestamp").alias("latest"))
    earlier = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, -1)
    watermarks = days.select("batch_date", (F.unix_micros(F.max("latest").over(earlier)) - delay_us).alias("watermark"))
    dropped = F.unix_micros("window_start") + MICROS_PER_DAY <= F.col("watermark")
    return arrived.join(F.broadcast(watermarks), "batch_date").filter(dropped).select(*MESSAGE_KEY, "timestamp", "window_start", "batch_date")
