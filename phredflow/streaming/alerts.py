"""Alerts to clinicians, raised once per patient and finding while reads arrive."""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from phredflow.operators.qc import is_labelled

# One match in a single read may be chance.
DEFAULT_MIN_READS = 3

FINDING = ["patient_id", "mutation_detected", "read_id"]
ALERT_SCHEMA = "patient_id bigint, mutation_detected string, n_reads bigint"


def _first_reads(min_reads: int):
    """Per task, the first `min_reads` reads of each patient and finding; no more are needed to raise an alert."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = defaultdict(set)
        for batch in batches:
            new = []
            for row, (patient, label, read) in enumerate(zip(*(batch[name].to_pylist() for name in FINDING))):
                reads = seen[patient, label]
                if len(reads) < min_reads and read not in reads:
                    reads.add(read)
                    new.append(row)
            yield batch.take(pa.array(new, pa.int64()))

    return run


def _raise_once(min_reads: int):
    """Remember a pair's reads until there are `min_reads`, then only that it has been alerted."""

    def run(pair: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known, alerted = state.get if state.exists else ([], False)
        reads = set(known)
        for batch in batches:
            if not alerted:
                reads.update(batch["read_id"])
        if alerted:
            return
        if len(reads) < min_reads:
            state.update((sorted(reads), False))
            return
        state.update(([], True))
        yield pd.DataFrame({"patient_id": [pair[0]], "mutation_detected": [pair[1]], "n_reads": [min_reads]})

    return run


def patient_finding_alerts(reads: DataFrame, manifest: DataFrame, min_reads: int = DEFAULT_MIN_READS) -> DataFrame:
    """A stream with one alert per patient and finding, as soon as `min_reads` of the patient's reads carry it.

    `reads` is a stream of processed reads, `manifest` a fixed table. A read counts for every
    patient it belongs to, and once however often it is delivered; late messages count too.
    `n_reads` is the number of reads that raised the alert. The query's state holds fewer than
    `min_reads` read ids per pair, and a flag once it has alerted, so a patient with very many
    reads costs no more than others. Write the alerts with a checkpointed append sink: a restart
    then neither repeats nor loses one.
    """
    patients = manifest.where(F.col("patient_id").isNotNull()).select("read_id", "patient_id")
    found = reads.filter(is_labelled()).select("read_id", "mutation_detected").join(patients, "read_id")
    first = found.select(*FINDING).mapInArrow(_first_reads(min_reads), "patient_id bigint, mutation_detected string, read_id string")
    return first.groupBy("patient_id", "mutation_detected").applyInPandasWithState(
        _raise_once(min_reads), ALERT_SCHEMA, "reads array<string>, alerted boolean", "append", GroupStateTimeout.NoTimeout
    )
