"""The read transform: decode, parse, score, gate, label and date bus messages.

Every step is a narrow projection or filter, so the whole transform runs in one
stage without a shuffle and is shared by batch jobs and streaming queries.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phredflow.functions import fastq
from phredflow.panel import DEFAULT_MIN_QUALITY, DEFAULT_PANEL, NO_MATCH
from phredflow.schemas import LAKE_COLUMNS, MESSAGE_KEY


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message (topic, partition, offset); exported copies collapse.

    Apply it to the narrowest projection a job needs, so the shuffle carries
    only those columns. Rows are dealt out by message first: copies are so few that
    looking for them before the shuffle would only sort every payload once more.
    """
    return df.repartition(*MESSAGE_KEY).dropDuplicates(MESSAGE_KEY)


def decode_payload(envelope: DataFrame) -> DataFrame:
    """Add raw_fastq: the payload as UTF-8 text, invalid bytes replaced, null kept."""
    return envelope.withColumn("raw_fastq", fastq.decode_utf8(F.col("value")))


def parse_reads(decoded: DataFrame, raw: str = "raw_fastq") -> DataFrame:
    """Add read_id, dna_sequence, quality_string: lines 1, 2 and 4 of the payload."""
    lines = fastq.payload_lines(F.col(raw))
    return (
        decoded.withColumn("_lines", lines)
        .withColumn("read_id", fastq.line_at(F.col("_lines"), 0))
        .withColumn("dna_sequence", fastq.line_at(F.col("_lines"), 1))
        .withColumn("quality_string", fastq.line_at(F.col("_lines"), 3))
        .drop("_lines")
    )


def score_reads(parsed: DataFrame) -> DataFrame:
    """Add quality_score, the mean Phred value of quality_string.

    The score is a generated column, so a filter on it reads the score that was
    computed once instead of repeating the expression.
    """
    return parsed.select("*", F.explode(F.array(fastq.phred_mean(F.col("quality_string")))).alias("quality_score"))


def quality_gate(scored: DataFrame, min_quality: float = DEFAULT_MIN_QUALITY) -> DataFrame:
    """Keep reads scoring at least `min_quality` (inclusive)."""
    return scored.filter(F.col("quality_score") >= F.lit(float(min_quality)))


def quality_rejects(scored: DataFrame, min_quality: float = DEFAULT_MIN_QUALITY) -> DataFrame:
    """The complement of quality_gate: reads scoring below `min_quality`."""
    return scored.filter(F.col("quality_score") < F.lit(float(min_quality)))


def rescue_reads(
    rejected: DataFrame,
    min_quality: float = DEFAULT_MIN_QUALITY,
    min_length: int = 36,
    panel: Iterable[tuple[str, str]] = DEFAULT_PANEL,
) -> DataFrame:
    """Cut reads that the gate drops to their longest leading part that reaches `min_quality`, and screen that.

    Reads whose part is shorter than `min_length`, or whose bases and qualities differ in length,
    are left out. The part is found in one pass over the qualities with a running sum.
    """
    start = F.struct(F.lit(0).cast("bigint").alias("total"), F.lit(0).alias("n"), F.lit(0).alias("kept"))

    def step(so_far, quality):
        total, n = so_far["total"] + F.ascii(quality) - 33, so_far["n"] + 1
        return F.struct(total.alias("total"), n.alias("n"), F.when(total / n >= F.lit(float(min_quality)), n).otherwise(so_far["kept"]).alias("kept"))

    kept = F.aggregate(F.split("quality_string", ""), start, step, lambda end: end["kept"])
    equal = rejected.filter(F.length("dna_sequence") == F.length("quality_string"))
    # Generated columns, as in score_reads, so that later filters and cuts do not repeat the pass.
    cut = equal.select("*", F.explode(F.array(kept)).alias("kept_length")).filter(F.col("kept_length") >= max(min_length, 1))
    for text in ("dna_sequence", "quality_string"):
        cut = cut.withColumn(text, F.left(text, "kept_length"))
    return (
        cut.drop("quality_score").transform(score_reads).transform(lambda d: classify_reads(d, panel)).transform(with_processing_date)
        .select(*MESSAGE_KEY, "read_id", "dna_sequence", "quality_string", "kept_length", "quality_score", "mutation_detected", "processing_date")
    )


def find_records(decoded: DataFrame) -> DataFrame:
    """Add records: the sound FASTQ records anywhere in raw_fastq, as read_id, dna_sequence and quality_string.

    White space around lines is ignored. The search runs from the top and goes on below each record
    found, so records never share a line. A missing '@' is put before the read id.
    """
    lines = F.transform(fastq.payload_lines(F.col("raw_fastq")), lambda line: F.btrim(line, F.lit(" \t\r")))
    at = lambda i, n: F.get("_lines", i + n)
    sound = lambda i: (
        (at(i, 0) != "") & at(i, 1).rlike(r"^[ACGTNacgtn]+\z") & at(i, 2).startswith("+")
        & (F.length(at(i, 1)) == F.length(at(i, 3))) & at(i, 3).rlike(r"^[!-~]+\z")
    )
    start = F.struct(F.lit(0).alias("free"), F.array().cast("array<int>").alias("found"))
    step = lambda so_far, i: F.when((i >= so_far["free"]) & sound(i), F.struct((i + 4).alias("free"), F.concat(so_far["found"], F.array(i)).alias("found"))).otherwise(so_far)
    places = F.when(F.size("_lines") >= 4, F.sequence(F.lit(0), F.size("_lines") - 4)).otherwise(F.array().cast("array<int>"))
    record = lambda i: F.struct(
        F.concat(F.when(at(i, 0).startswith("@"), "").otherwise("@"), at(i, 0)).alias("read_id"), at(i, 1).alias("dna_sequence"), at(i, 3).alias("quality_string")
    )
    # A generated column, as in score_reads, so that lines are split once.
    split = decoded.select("*", F.explode(F.array(lines)).alias("_lines"))
    return split.withColumn("records", F.transform(F.aggregate(places, start, step, lambda end: end["found"]), record)).drop("_lines")


def repair_reads(
    recorded: DataFrame, min_quality: float = DEFAULT_MIN_QUALITY, panel: Iterable[tuple[str, str]] = DEFAULT_PANEL
) -> DataFrame:
    """Passing records that the read transform misses or stores otherwise, from messages with `records`.

    A record that is just what the transform makes of its message is left out.
    """
    fields = ["read_id", "dna_sequence", "quality_string"]
    plain = parse_reads(recorded).withColumn("_plain", F.struct(*fields)).drop(*fields)
    each = plain.select(*MESSAGE_KEY, "timestamp", "_plain", F.posexplode("records").alias("_nth", "_record"))
    other = each.where(~F.col("_record").eqNullSafe(F.col("_plain"))).select(*MESSAGE_KEY, "timestamp", (F.col("_nth") + 1).alias("record_no"), "_record.*")
    passed = quality_gate(score_reads(other), min_quality)
    return (
        passed.transform(lambda d: classify_reads(d, panel)).transform(with_processing_date)
        .select(*MESSAGE_KEY, "record_no", *fields, "quality_score", "mutation_detected", "processing_date")
    )


def classify_reads(parsed: DataFrame, panel: Iterable[tuple[str, str]] = DEFAULT_PANEL) -> DataFrame:
    """Add mutation_detected: the first panel label whose motif the bases contain."""
    return parsed.withColumn("mutation_detected", fastq.classify(F.col("dna_sequence"), tuple(panel)))


def with_processing_date(df: DataFrame) -> DataFrame:
    """Add processing_date, the UTC date of the record timestamp."""
    return df.withColumn("processing_date", fastq.utc_date(F.col("timestamp")))


def scored_messages(envelope: DataFrame, panel: Iterable[tuple[str, str]] = DEFAULT_PANEL) -> DataFrame:
    """Every message decoded, parsed, scored, labelled and dated, before the gate."""
    return (
        envelope.transform(decode_payload)
        .transform(parse_reads)
        .transform(score_reads)
        .transform(lambda d: classify_reads(d, panel))
        .transform(with_processing_date)
    )


def qc_transform(
    envelope: DataFrame,
    min_quality: float = DEFAULT_MIN_QUALITY,
    panel: Iterable[tuple[str, str]] = DEFAULT_PANEL,
) -> DataFrame:
    """Bus records to lake rows: decode, parse, score, gate, label, date.

    No deduplication happens here; callers dedupe messages where it is cheapest.
    """
    return qc_text_transform(decode_payload(envelope), min_quality, panel)


def qc_text_transform(
    decoded: DataFrame,
    min_quality: float = DEFAULT_MIN_QUALITY,
    panel: Iterable[tuple[str, str]] = DEFAULT_PANEL,
) -> DataFrame:
    """The transform from decoded payload text (raw_fastq) onward; used for replays."""
    scored = decoded.transform(parse_reads).transform(score_reads)
    passed = quality_gate(scored, min_quality)
    return (
        passed.transform(lambda d: classify_reads(d, panel))
        .transform(with_processing_date)
        .select(*LAKE_COLUMNS)
    )


def is_labelled(col_name: str = "mutation_detected"):
    return F.col(col_name) != F.lit(NO_MATCH)


def mutation_only_feed(reads: DataFrame, mutations_only: bool = False) -> DataFrame:
    """Optionally keep only labelled reads ahead of the serving upsert (off by default)."""
    return reads.filter(is_labelled()) if mutations_only else reads


__all__ = [
    "MESSAGE_KEY",
    "classify_reads",
    "decode_payload",
    "find_records",
    "distinct_messages",
    "is_labelled",
    "mutation_only_feed",
    "parse_reads",
    "qc_text_transform",
    "qc_transform",
    "quality_gate",
    "quality_rejects",
    "repair_reads",
    "rescue_reads",
    "score_reads",
    "scored_messages",
    "with_processing_date",
]
