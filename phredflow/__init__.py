"""phredflow: quality control and motif screening of sequencing reads on Spark.

Reads arrive as FASTQ payloads on a message bus or as landed FASTQ files. They are
decoded, parsed, scored by mean Phred quality, gated, labelled against a panel of
screening motifs and stored in a date/label partitioned Parquet lake plus a serving
table holding the latest row per read id. Reports (dashboard figures, per-patient
summaries, lane and instrument QC) are DataFrame queries over those tables.

Motif labels are screening hits, not diagnoses.
"""

from phredflow.panel import DEFAULT_PANEL, NON_FINDINGS

__all__ = ["DEFAULT_PANEL", "NON_FINDINGS"]
