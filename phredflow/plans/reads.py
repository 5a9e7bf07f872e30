"""Batch jobs over the bus export: the read transform, its quarantine and QC reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phredflow import tables
from phredflow.functions import first_line
from phredflow.operators import bus_order, motifs, panels, qc, reports, serving, sketches
from phredflow.schemas import LAKE_COLUMNS, MESSAGE_KEY
from phredflow.session import run_folder

def bus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.bus_messages(spark, tables_dir)


def lake_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the lake holds: one per passing distinct message."""
    return qc.distinct_messages(qc.qc_transform(bus(spark, tables_dir))).select(*LAKE_COLUMNS)


def scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct message scored, labelled and dated, before the gate."""
    return reports.narrow_scored(qc.scored_messages(bus(spark, tables_dir)))


def decode_payload(spark, tables_dir):
    return qc.distinct_messages(qc.decode_payload(bus(spark, tables_dir)).select(*MESSAGE_KEY, "timestamp", "raw_fastq"))


def parse_reads(spark, tables_dir):
    return qc.parse_reads(decode_payload(spark, tables_dir)).select(
        *MESSAGE_KEY, "read_id", "dna_sequence", "quality_string"
    )


def score_reads(spark, tables_dir):
    parsed = qc.parse_reads(qc.decode_payload(bus(spark, tables_dir))).select(*MESSAGE_KEY, "quality_string")
    return qc.score_reads(parsed).select(*MESSAGE_KEY, "quality_score").dropDuplicates(MESSAGE_KEY)


def quality_gate(spark, tables_dir, min_quality: float = 30.0):
    parsed = qc.parse_reads(qc.decode_payload(bus(spark, tables_dir))).select(*MESSAGE_KEY, "read_id", "quality_string")
    return (
        qc.quality_gate(qc.score_reads(parsed), min_quality)
        .select(*MESSAGE_KEY, "read_id", "quality_score")
        .dropDuplicates(MESSAGE_KEY)
    )


def classify_reads(spark, tables_dir):
    parsed = qc.parse_reads(qc.decode_payload(bus(spark, tables_dir))).select(*MESSAGE_KEY, "dna_sequence")
    return qc.classify_reads(parsed).select(*MESSAGE_KEY, "mutation_detected").dropDuplicates(MESSAGE_KEY)


def processing_date(spark, tables_dir):
    return (
        qc.with_processing_date(bus(spark, tables_dir).select(*MESSAGE_KEY, "timestamp"))
        .select(*MESSAGE_KEY, "processing_date")
        .dropDuplicates(MESSAGE_KEY)
    )


def qc_reads(spark, tables_dir):
    return lake_rows(spark, tables_dir)


def header_tap(spark, tables_dir):
    decoded = qc.decode_payload(bus(spark, tables_dir))
    return decoded.select(*MESSAGE_KEY, "timestamp", first_line(F.col("raw_fastq")).alias("read_id")).dropDuplicates(
        MESSAGE_KEY
    )


def qc_rejects(spark, tables_dir, min_quality: float = 30.0):
    """Messages the gate drops, written to a quarantine table and returned from it."""
    parsed = qc.parse_reads(qc.decode_payload(bus(spark, tables_dir)))
    rejects = (
        qc.quality_rejects(qc.score_reads(parsed), min_quality)
        .select(*MESSAGE_KEY, "timestamp", "read_id", "raw_fastq", "quality_score")
        .dropDuplicates(MESSAGE_KEY)
    )
    path = f"{run_folder(spark, 'qc_rejects')}/quarantine"
    rejects.write.parquet(path)
    return spark.read.parquet(path)


def qc_run_summary(spark, tables_dir):
    return reports.qc_run_summary(scored(spark, tables_dir))


def serving_cell_text(spark, tables_dir):
    return serving.serving_cell_text(lake_rows(spark, tables_dir))


def mutation_only_feed(spark, tables_dir, mutations_only: bool = True):
    return qc.mutation_only_feed(lake_rows(spark, tables_dir), mutations_only).select(
        *MESSAGE_KEY, "read_id", "quality_score", "mutation_detected", "processing_date"
    )


def repeated_read_ids(spark, tables_dir):
    return reports.repeated_read_ids(lake_rows(spark, tables_dir))


def mutation_patterns(spark, tables_dir):
    return reports.mutation_patterns(lake_rows(spark, tables_dir))


def daily_qc_report(spark, tables_dir):
    return reports.daily_qc_report(scored(spark, tables_dir))


def lane_quality(spark, tables_dir):
    return reports.lane_quality(scored(spark, tables_dir))


def barcode_quality(spark, tables_dir):
    return reports.barcode_quality(scored(spark, tables_dir))


def instrument_daily_quality(spark, tables_dir):
    return reports.instrument_daily_quality(scored(spark, tables_dir))


def late_rows(spark, tables_dir):
    return bus_order.late_rows(bus(spark, tables_dir))


def panel_screen(spark, tables_dir):
    passing = qc.qc_transform(bus(spark, tables_dir)).select(*MESSAGE_KEY, "dna_sequence").dropDuplicates(MESSAGE_KEY)
    return panels.panel_screen(passing, tables.read(spark, tables_dir, tables.MOTIF_PANELS))


def approx_served_reads(spark, tables_dir):
    # Sketches are insensitive to exported copies, so no deduplication is needed.
    return sketches.approx_served_reads(qc.qc_transform(bus(spark, tables_dir)))


def approx_quality_percentiles(spark, tables_dir):
    return sketches.approx_quality_percentiles(lake_rows(spark, tables_dir))


def rescued_reads(spark, tables_dir, min_quality: float = 30.0, min_length: int = 36):
    """Reads that the gate drops only for their poor tail, without it."""
    rejected = qc.quality_rejects(qc.score_reads(qc.parse_reads(qc.decode_payload(bus(spark, tables_dir)))), min_quality)
    return qc.distinct_messages(qc.rescue_reads(rejected, min_quality, min_length))


def repaired_reads(spark, tables_dir, min_quality: float = 30.0):
    """Passing reads that off-format payloads hide; messages without any record go to a quarantine table."""
    recorded = qc.find_records(qc.decode_payload(bus(spark, tables_dir)))
    folder = run_folder(spark, "repaired_reads")
    empty = recorded.where(F.coalesce(F.size("records"), F.lit(0)) <= 0).select(*MESSAGE_KEY, "timestamp", "raw_fastq")
    empty.dropDuplicates(MESSAGE_KEY).write.parquet(f"{folder}/quarantine")
    # Few reads need repair, so exported copies are removed from those only.
    return qc.repair_reads(recorded, min_quality).dropDuplicates([*MESSAGE_KEY, "record_no"])


def cycle_quality(spark, tables_dir):
    return reports.cycle_quality(parse_reads(spark, tables_dir))


def motif_enrichment(spark, tables_dir, k: int = 9):
    # Copies of a message are copies of its read, which count once.
    return motifs.motif_enrichment(qc.qc_transform(bus(spark, tables_dir)), k)


# Reference SQL (DuckDB dialect) stating what the batch read queries return, over
# the input tables registered as views under their own names. Tests compare the
# queries with it.


def utf8_text_sql(col: str) -> str:
    """SQL decoding a binary column as UTF-8, or byte by byte with U+FFFD for every
    non-ASCII byte when the whole value is not valid UTF-8 (stray bytes in ASCII text)."""
    byte = f"('0x' || substr(hex({col}), 2 * i + 1, 2))::INTEGER"
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE coalesce(try(decode({col})), "
        f"array_to_string(list_transform(range(octet_length({col})), "
        f"lambda i: CASE WHEN {byte} < 128 THEN chr({byte}) ELSE chr(65533) END), '')) END"
    )


# One CTE chain shared by the read queries: distinct messages, decoded, parsed,
# scored, labelled and dated, before the gate.
SCORED_MESSAGES_SQL = f"""
WITH msg AS (
    SELECT topic, "partition", "offset", any_value("timestamp") AS "timestamp",
           any_value(value) AS value
    FROM read_messages GROUP BY topic, "partition", "offset"
), decoded AS (
    SELECT topic, "partition", "offset", "timestamp", {utf8_text_sql("value")} AS raw_fastq
    FROM msg
), parsed AS (
    SELECT *, string_split(raw_fastq, chr(10))[1] AS read_id,
           string_split(raw_fastq, chr(10))[2] AS dna_sequence,
           string_split(raw_fastq, chr(10))[4] AS quality_string
    FROM decoded
), scored AS (
    SELECT *,
        CASE WHEN quality_string IS NULL OR length(quality_string) = 0 THEN 0.0
             ELSE list_sum(list_transform(string_split(quality_string, ''), lambda c: unicode(c) - 33))
                  / length(quality_string) END AS quality_score,
        CASE WHEN contains(dna_sequence, 'TGTCGATGG') THEN 'BRCA1_DEL_AG'
             WHEN contains(dna_sequence, 'CCTCTAACC') THEN 'BRCA2_INS_T'
             WHEN contains(dna_sequence, 'GTGGAGCAC') THEN 'EGFR_L858R'
             WHEN contains(dna_sequence, 'TAGCTACAG') THEN 'BRAF_V600E'
             WHEN contains(dna_sequence, 'GCTTTTTG') THEN 'FUSION_EML4_ALK'
             WHEN contains(dna_sequence, 'CGGAGGAG') THEN 'FUSION_TMPRSS2_ETV1'
             ELSE 'NONE' END AS mutation_detected,
        CAST(timezone('UTC', "timestamp") AS DATE) AS processing_date
    FROM parsed
), lake AS (
    SELECT topic, "partition", "offset", "timestamp", read_id, dna_sequence, quality_string,
           quality_score, mutation_detected, processing_date
    FROM scored WHERE quality_score >= 30
)
"""

DECODE_PAYLOAD_SQL = SCORED_MESSAGES_SQL + 'SELECT topic, "partition", "offset", "timestamp", raw_fastq FROM decoded'

PARSE_READS_SQL = (
    SCORED_MESSAGES_SQL + 'SELECT topic, "partition", "offset", read_id, dna_sequence, quality_string FROM parsed'
)

SCORE_READS_SQL = SCORED_MESSAGES_SQL + 'SELECT topic, "partition", "offset", quality_score FROM scored'

QUALITY_GATE_SQL = (
    SCORED_MESSAGES_SQL + 'SELECT topic, "partition", "offset", read_id, quality_score FROM scored '
    "WHERE quality_score >= 30"
)

CLASSIFY_READS_SQL = SCORED_MESSAGES_SQL + 'SELECT topic, "partition", "offset", mutation_detected FROM scored'

PROCESSING_DATE_SQL = SCORED_MESSAGES_SQL + 'SELECT topic, "partition", "offset", processing_date FROM scored'

QC_READS_SQL = SCORED_MESSAGES_SQL + "SELECT * FROM lake"

HEADER_TAP_SQL = (
    SCORED_MESSAGES_SQL + 'SELECT topic, "partition", "offset", "timestamp", '
    "CASE WHEN raw_fastq IS NULL THEN NULL ELSE split_part(raw_fastq, chr(10), 1) END AS read_id FROM decoded"
)

QC_REJECTS_SQL = (
    SCORED_MESSAGES_SQL + 'SELECT topic, "partition", "offset", "timestamp", read_id, raw_fastq, quality_score '
    "FROM scored WHERE quality_score < 30"
)

QC_RUN_SUMMARY_SQL = (
    SCORED_MESSAGES_SQL
    + """SELECT count(*) AS n_messages,
       count(*) FILTER (WHERE quality_score >= 30) AS n_passed,
       count(*) FILTER (WHERE quality_score < 30) AS n_rejected,
       count(*) FILTER (WHERE quality_score >= 30 AND mutation_detected <> 'NONE') AS n_findings,
       count(DISTINCT read_id) FILTER (WHERE quality_score >= 30) AS n_passed_ids,
       avg(quality_score) FILTER (WHERE quality_score >= 30) AS mean_quality
FROM scored"""
)

SERVING_CELL_TEXT_SQL = (
    SCORED_MESSAGES_SQL + 'SELECT topic, "partition", "offset", read_id, mutation_detected AS mutation, '
    "CAST(quality_score AS VARCHAR) AS quality, strftime(processing_date, '%Y-%m-%d') AS date FROM lake"
)

MUTATION_ONLY_FEED_SQL = (
    SCORED_MESSAGES_SQL + 'SELECT topic, "partition", "offset", read_id, quality_score, mutation_detected, '
    "processing_date FROM lake WHERE mutation_detected <> 'NONE'"
)

# Header fields of every distinct scored message, for the QC reports.
HEADER_FIELDS_SQL_CTE = (
    SCORED_MESSAGES_SQL
    + """, headed AS (
    SELECT *, split_part(read_id, ' ', 1) AS header FROM scored
), fielded AS (
    SELECT *, string_split(substr(header, 2), ':') AS f,
           starts_with(header, '@') AND len(string_split(substr(header, 2), ':')) = 7 AS ok
    FROM headed
), reported AS (
    SELECT *,
        CASE WHEN ok THEN f[1] END AS instrument,
        CASE WHEN ok AND regexp_matches(f[2], '^-?[0-9]+$') THEN TRY_CAST(f[2] AS INTEGER) END AS run,
        CASE WHEN ok THEN f[3] END AS flowcell,
        CASE WHEN ok AND regexp_matches(f[4], '^-?[0-9]+$') THEN TRY_CAST(f[4] AS INTEGER) END AS lane,
        CASE WHEN strpos(read_id, ' ') > 0 AND contains(substr(read_id, strpos(read_id, ' ') + 1), ':')
             THEN string_split(substr(read_id, strpos(read_id, ' ') + 1), ':')[-1] END AS barcode
    FROM fielded
)
"""
)

DAILY_QC_REPORT_SQL = (
    SCORED_MESSAGES_SQL
    + """SELECT processing_date AS day, count(*) AS n_messages,
       count(*) FILTER (WHERE quality_score < 30) AS n_rejected,
       count(*) FILTER (WHERE quality_score < 30) / count(*) AS reject_rate,
       count(*) FILTER (WHERE quality_score >= 30 AND mutation_detected <> 'NONE') AS n_findings,
       avg(quality_score) FILTER (WHERE quality_score >= 30) AS mean_quality
FROM scored GROUP BY processing_date"""
)

LANE_QUALITY_SQL = (
    HEADER_FIELDS_SQL_CTE
    + """SELECT instrument, run, flowcell, lane, count(*) AS n_reads,
       count(*) FILTER (WHERE quality_score >= 30) AS n_passed, avg(quality_score) AS mean_quality
FROM reported GROUP BY instrument, run, flowcell, lane"""
)

BARCODE_QUALITY_SQL = (
    HEADER_FIELDS_SQL_CTE
    + """SELECT flowcell, barcode, count(*) AS n_reads,
       count(*) FILTER (WHERE quality_score >= 30) AS n_passed, avg(quality_score) AS mean_quality
FROM reported GROUP BY flowcell, barcode"""
)

INSTRUMENT_DAILY_QUALITY_SQL = (
    HEADER_FIELDS_SQL_CTE
    + """SELECT instrument, processing_date AS day, count(*) AS n_reads,
       count(*) FILTER (WHERE quality_score < 30) AS n_rejected,
       count(*) FILTER (WHERE quality_score < 30) / count(*) AS reject_rate,
       avg(quality_score) AS mean_quality
FROM reported GROUP BY instrument, processing_date"""
)

LATE_ROWS_SQL = """
WITH msg AS (
    SELECT topic, "partition", "offset", any_value("timestamp") AS "timestamp"
    FROM read_messages GROUP BY topic, "partition", "offset"
), ordered AS (
    SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM msg
)
SELECT topic, "partition", "offset", "timestamp", prior_max,
       epoch_us(prior_max) - epoch_us("timestamp") AS lateness_us
FROM ordered WHERE epoch_us(prior_max) - epoch_us("timestamp") > 3600000000
"""

PANEL_SCREEN_SQL = (
    SCORED_MESSAGES_SQL
    + """, entries AS (
    SELECT DISTINCT panel_id, label, motif, priority FROM motif_panels WHERE active
), hits AS (
    SELECT l.topic, l."partition", l."offset", e.panel_id, e.label
    FROM lake l JOIN entries e ON contains(l.dna_sequence, e.motif)
    QUALIFY row_number() OVER (PARTITION BY l.topic, l."partition", l."offset", e.panel_id
                               ORDER BY e.priority, e.label) = 1
), labelled AS (
    SELECT p.panel_id, coalesce(h.label, 'NONE') AS label
    FROM lake l CROSS JOIN (SELECT DISTINCT panel_id FROM entries) p
    LEFT JOIN hits h ON h.topic = l.topic AND h."partition" = l."partition" AND h."offset" = l."offset"
                    AND h.panel_id = p.panel_id
)
SELECT panel_id, label, count(*) AS n_reads FROM labelled GROUP BY panel_id, label"""
)

REPEATED_READ_IDS_SQL = (
    SCORED_MESSAGES_SQL
    + """, latest AS (
    SELECT read_id, mutation_detected AS served_mutation FROM lake
    QUALIFY row_number() OVER (
        PARTITION BY read_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC, topic DESC) = 1
)
SELECT g.read_id, g.n_rows, g.n_days, g.n_labels, latest.served_mutation
FROM (SELECT read_id, count(*) AS n_rows, count(DISTINCT processing_date) AS n_days,
             count(DISTINCT mutation_detected) AS n_labels
      FROM lake GROUP BY read_id HAVING count(*) >= 2) g
JOIN latest ON latest.read_id = g.read_id"""
)

MUTATION_PATTERNS_SQL = (
    SCORED_MESSAGES_SQL
    + """SELECT processing_date, mutation_detected, count(*) AS n_reads,
       count(*) / sum(count(*)) OVER (PARTITION BY processing_date) AS share
FROM lake GROUP BY processing_date, mutation_detected"""
)

RESCUED_READS_SQL = (
    SCORED_MESSAGES_SQL
    + """, cut AS (
    SELECT *, list_max(list_filter(range(1, length(quality_string) + 1), lambda n:
               list_sum(list_transform(string_split(quality_string[:n], ''), lambda c: unicode(c) - 33)) / n >= 30)) AS kept_length
    FROM scored WHERE quality_score < 30 AND length(dna_sequence) = length(quality_string) AND quality_string <> ''
), parts AS (
    SELECT topic, "partition", "offset", read_id, dna_sequence[:kept_length] AS dna_sequence,
           quality_string[:kept_length] AS quality_string, CAST(kept_length AS INTEGER) AS kept_length, processing_date
    FROM cut WHERE kept_length >= 36
)
SELECT topic, "partition", "offset", read_id, dna_sequence, quality_string, kept_length,
       list_sum(list_transform(string_split(quality_string, ''), lambda c: unicode(c) - 33)) / kept_length AS quality_score,
       CASE WHEN contains(dna_sequence, 'TGTCGATGG') THEN 'BRCA1_DEL_AG'
            WHEN contains(dna_sequence, 'CCTCTAACC') THEN 'BRCA2_INS_T'
            WHEN contains(dna_sequence, 'GTGGAGCAC') THEN 'EGFR_L858R'
            WHEN contains(dna_sequence, 'TAGCTACAG') THEN 'BRAF_V600E'
            WHEN contains(dna_sequence, 'GCTTTTTG') THEN 'FUSION_EML4_ALK'
            WHEN contains(dna_sequence, 'CGGAGGAG') THEN 'FUSION_TMPRSS2_ETV1'
            ELSE 'NONE' END AS mutation_detected,
       processing_date
FROM parts"""
)

CYCLE_QUALITY_SQL = (
    HEADER_FIELDS_SQL_CTE
    + """, sound AS (
    SELECT flowcell, upper(dna_sequence) AS bases, quality_string FROM reported
    WHERE length(dna_sequence) = length(quality_string)
      AND regexp_full_match(dna_sequence, '[ACGTNacgtn]+') AND regexp_full_match(quality_string, '[!-~]+')
), split AS (
    SELECT flowcell, unnest(range(1, length(bases) + 1)) AS position, unnest(string_split(bases, '')) AS base,
           unnest(string_split(quality_string, '')) AS quality
    FROM sound
), places AS (
    SELECT flowcell, position, base, unicode(quality) - 33 AS quality FROM split
)
SELECT flowcell, CAST(position AS INTEGER) AS position, count(*) AS n_reads, avg(quality) AS mean_quality,
       quantile_disc(quality, 0.25) AS lower_quartile, quantile_disc(quality, 0.5) AS median,
       avg(pow(10, -quality / 10)) AS error_rate,
       count(*) FILTER (WHERE base IN ('G', 'C')) / nullif(count(*) FILTER (WHERE base <> 'N'), 0) AS gc_share,
       count(*) FILTER (WHERE base = 'N') / count(*) AS n_share
FROM places GROUP BY flowcell, position"""
)

MOTIF_ENRICHMENT_SQL = (
    SCORED_MESSAGES_SQL
    + """, reads AS (
    SELECT DISTINCT read_id, dna_sequence FROM lake WHERE dna_sequence IS NOT NULL
), numbered AS (
    SELECT row_number() OVER () AS read, dna_sequence FROM reads
), places AS (
    SELECT read, unnest(list_transform(range(1, length(dna_sequence) - 7), lambda i: substr(dna_sequence, i, 9))) AS motif FROM numbered
), motifs AS (
    SELECT motif, count(*) AS n_places, count(DISTINCT read) AS n_reads FROM places
    WHERE regexp_full_match(motif, '[ACGT]{9}') GROUP BY motif
), bases AS (
    SELECT base, count(*) / sum(count(*)) OVER () AS share
    FROM (SELECT unnest(string_split(dna_sequence, '')) AS base FROM reads) WHERE base IN ('A', 'C', 'G', 'T') GROUP BY base
), shares AS (
    SELECT map(list(base), list(share)) AS share FROM bases
), chances AS (
    SELECT motif, n_places, n_reads, sum(n_places) OVER ()
        * list_product(list_transform(string_split(motif, ''), lambda c: share[c])) AS expected
    FROM motifs, shares
)
SELECT motif, n_places, n_reads, expected, n_places / expected AS enrichment,
       CASE motif WHEN 'TGTCGATGG' THEN 'BRCA1_DEL_AG' WHEN 'CCTCTAACC' THEN 'BRCA2_INS_T' WHEN 'GTGGAGCAC' THEN 'EGFR_L858R'
            WHEN 'TAGCTACAG' THEN 'BRAF_V600E'
            ELSE CASE WHEN contains(motif, 'GCTTTTTG') THEN 'FUSION_EML4_ALK' WHEN contains(motif, 'CGGAGGAG') THEN 'FUSION_TMPRSS2_ETV1'
                      ELSE 'NONE' END END AS mutation_detected
FROM chances"""
)
