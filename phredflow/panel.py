"""The default screening panel and the labels that do not count as findings."""

# Default screening panel: (label, motif) in priority order; the first motif
# contained in a read's bases gives its label.
DEFAULT_PANEL: tuple[tuple[str, str], ...] = (
    ("BRCA1_DEL_AG", "TGTCGATGG"),
    ("BRCA2_INS_T", "CCTCTAACC"),
    ("EGFR_L858R", "GTGGAGCAC"),
    ("BRAF_V600E", "TAGCTACAG"),
    ("FUSION_EML4_ALK", "GCTTTTTG"),
    ("FUSION_TMPRSS2_ETV1", "CGGAGGAG"),
)

# Label of a read that matched no motif.
NO_MATCH = "NONE"

# Label the serving scan gives a read whose mutation cell is absent.
ABSENT_LABEL = "Unknown"

# Labels that are not findings, compared exactly (case and white space count).
NON_FINDINGS: tuple[str, str] = (NO_MATCH, ABSENT_LABEL)

# Quality gate: reads whose mean Phred score reaches this value pass.
DEFAULT_MIN_QUALITY = 30.0

# Target the dashboard compares the global mean quality with.
QUALITY_TARGET = 30.0


def panel_labels(panel=DEFAULT_PANEL) -> list[str]:
    return [label for label, _ in panel]
