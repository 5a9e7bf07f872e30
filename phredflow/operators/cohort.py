"""Patient-level summaries: served reads joined to the sample manifest.

The join is on read_id, which is spread evenly; per-patient grouping follows
with map-side partial aggregation, so the deep-run patient holding a large
share of reads is combined in every task before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phredflow.functions import is_finding, sample_fields
from phredflow.panel import DEFAULT_PANEL, panel_labels


def patient_manifest(manifest: DataFrame) -> DataFrame:
    """Distinct (read_id, patient_id) pairs with a patient."""
    return manifest.select("read_id", "patient_id").where(F.col("patient_id").isNotNull()).distinct()


def matched_reads(serving: DataFrame, manifest: DataFrame) -> DataFrame:
    """Serving rows with their patient; a read of two patients appears under both."""
    return serving.join(patient_manifest(manifest), "read_id", "inner")


def patient_profile(matched: DataFrame) -> DataFrame:
    finding = is_finding(F.col("mutation"))
    return matched.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("total_reads"),
        F.count_if(finding).alias("pathogenic_reads"),
        F.avg("quality").alias("mean_quality"),
        F.array_join(F.sort_array(F.collect_set(F.when(finding, F.col("mutation")))), ",").alias("mutations"),
    )


def patient_label_counts(matched: DataFrame) -> DataFrame:
    return (
        matched.filter(is_finding(F.col("mutation")))
        .groupBy("patient_id", "mutation")
        .agg(F.count(F.lit(1)).alias("n_reads"))
    )


def unmatched_served_reads(serving: DataFrame, manifest: DataFrame) -> DataFrame:
    return serving.join(patient_manifest(manifest), "read_id", "left_anti")


def manifest_proposals(reads: DataFrame, manifest: DataFrame) -> DataFrame:
    """A patient for each read id that the manifest lacks: the one most reads of its sample belong to.

    Gives (read_id, flowcell, barcode, patient_id, support, share): how many of the sample's listed
    reads name that patient, and their share. There is no proposal where patients tie, or
    where no read of the sample is listed. Votes are counted per sample and patient before the join.
    """
    owners = patient_manifest(manifest)
    sample = [column.alias(name) for name, column in sample_fields(F.col("read_id")).items()]
    listed = owners.select("read_id", "patient_id", *sample).where("flowcell IS NOT NULL")
    votes = listed.groupBy("flowcell", "barcode", "patient_id").agg(F.count("*").alias("n"))
    winners = votes.groupBy("flowcell", "barcode").agg(
        F.max("n").alias("support"),
        F.max(F.struct("n", "patient_id"))["patient_id"].alias("last"),
        F.min(F.struct(-F.col("n"), "patient_id"))["patient_id"].alias("first"),
    )
    # A read that names two patients is one read of its sample.
    sizes = listed.select("flowcell", "barcode", "read_id").distinct().groupBy("flowcell", "barcode").agg(F.count("*").alias("n_listed"))
    missing = reads.select("read_id").distinct().join(owners, "read_id", "left_anti").select("read_id", *sample)
    found = missing.join(winners.join(sizes, ["flowcell", "barcode"]), ["flowcell", "barcode"], "left")
    return found.select(
        "read_id", "flowcell", "barcode", F.when(F.col("first") == F.col("last"), F.col("first")).alias("patient_id"),
        F.coalesce("support", F.lit(0)).cast("bigint").alias("support"), (F.col("support") / F.col("n_listed")).alias("share"),
    )


def patient_priority_alerts(matched: DataFrame, k: int = 3) -> DataFrame:
    """Each patient's k most recent findings (date text descending, ties by read_id).

    The rank filter is planned as a window group limit, which keeps only k rows
    per patient in every task before the shuffle.
    """
    order = Window.partitionBy("patient_id").orderBy(F.col("date").desc(), F.col("read_id").asc())
    ranked = matched.filter(is_finding(F.col("mutation"))).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("patient_id", "rank", "read_id", "mutation", "quality", "date")


def cohort_prevalence(matched: DataFrame) -> DataFrame:
    """Per finding label: patients carrying it, their reads, and the share of the cohort."""
    cohort = matched.select(F.count_distinct("patient_id")).scalar()
    per_label = patient_label_counts(matched).groupBy("mutation").agg(
        F.count(F.lit(1)).alias("n_patients"), F.sum("n_reads").alias("n_reads")
    )
    return per_label.select("mutation", "n_patients", "n_reads", (F.col("n_patients") / cohort).alias("share"))


def gene_correlation(matched: DataFrame, panel=DEFAULT_PANEL) -> DataFrame:
    """Per unordered pair of panel labels: patients with both, and Pearson's r of counts.

    Per-patient counts of each label (zeros included) come from one grouped
    aggregate; all pair statistics then come from one global aggregate. r is
    null when a count is constant across patients or there are under two patients.
    """
    labels = sorted(panel_labels(panel))
    cols = {label: f"c{i}" for i, label in enumerate(labels)}
    counts = matched.groupBy("patient_id").agg(
        *[F.count_if(F.col("mutation") == label).alias(cols[label]) for label in labels]
    )
    pairs = [(a, b) for i, a in enumerate(labels) for b in labels[i + 1:]]
    stats = []
    for j, (a, b) in enumerate(pairs):
        ca, cb = F.col(cols[a]), F.col(cols[b])
        stats += [
            F.count_if((ca > 0) & (cb > 0)).alias(f"both{j}"),
            F.covar_samp(ca, cb).alias(f"cov{j}"),
            F.stddev_samp(ca).alias(f"sa{j}"),
            F.stddev_samp(cb).alias(f"sb{j}"),
        ]
    agg = counts.agg(*stats)
    rows = F.array(
        *[
            F.struct(
                F.lit(a).alias("mutation_a"),
                F.lit(b).alias("mutation_b"),
                F.col(f"both{j}").alias("patients_both"),
                F.try_divide(F.col(f"cov{j}"), F.col(f"sa{j}") * F.col(f"sb{j}")).alias("correlation"),
            )
            for j, (a, b) in enumerate(pairs)
        ]
    )
    return agg.select(F.inline(rows))
