"""Screening passing reads against configured motif panels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phredflow.panel import NO_MATCH


def active_entries(panels: DataFrame) -> DataFrame:
    """Distinct active (panel_id, priority, label, motif) entries."""
    return panels.filter(F.col("active")).select("panel_id", "priority", "label", "motif").distinct()


def panel_screen(reads: DataFrame, panels: DataFrame) -> DataFrame:
    """Per (panel_id, label): passing reads whose first matching active entry has that label.

    Entries are ordered by priority, then label; reads matching nothing count as NONE.
    The configuration reaches the tasks as one value: its panels, each with its
    entries in order.
    """
    entry = F.struct("priority", "label", "motif")
    per_panel = active_entries(panels).groupBy("panel_id").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    every = per_panel.select(F.collect_list(F.struct("panel_id", "entries"))).scalar()

    def screened(panel):
        hits = F.filter(panel["entries"], lambda e: F.contains(F.col("dna_sequence"), e["motif"]))
        return F.struct(panel["panel_id"].alias("panel_id"), F.coalesce(F.get(hits, 0)["label"], F.lit(NO_MATCH)).alias("label"))

    labels = reads.select("dna_sequence", every.alias("panels")).select(F.inline(F.transform("panels", screened)))
    return labels.groupBy("panel_id", "label").agg(F.count(F.lit(1)).alias("n_reads"))
