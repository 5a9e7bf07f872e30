"""Release of the lake's reads for research: per patient, without identities."""

import hashlib
import hmac
import secrets
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phredflow.operators.cohort import patient_manifest


def _name_subjects(batches: Iterable[pa.RecordBatch], secret: bytes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = [hmac.new(secret, str(patient).encode(), hashlib.sha256).hexdigest() for patient in batch["patient_id"].to_pylist()]
        yield batch.append_column("subject", pa.array(names, pa.string()))


def released_reads(lake: DataFrame, manifest: DataFrame, secret: str | None = None) -> DataFrame:
    """Reads of known patients: (subject, day_no, dna_sequence, quality_string, quality_score, mutation_detected).

    A subject is a keyed hash of the patient, the same wherever the same secret is used. Days count from the
    patient's first one. The secret is a value inside the function that names subjects, so no query
    plan or log shows it; without one, a new one is drawn and forgotten.
    """
    key = (secrets.token_hex(32) if secret is None else secret).encode()
    owners = patient_manifest(manifest)
    first = lake.select("read_id", "processing_date").join(owners, "read_id").groupBy("patient_id").agg(F.min("processing_date").alias("first_date"))
    kind = first.schema["patient_id"].dataType.simpleString()
    subjects = first.mapInArrow(partial(_name_subjects, secret=key), f"patient_id {kind}, first_date date, subject string")
    return lake.join(owners, "read_id").join(subjects, "patient_id").select(
        "subject", F.date_diff("processing_date", "first_date").alias("day_no"), "dna_sequence", "quality_string", "quality_score", "mutation_detected"
    )


def write_release(lake: DataFrame, manifest: DataFrame, path: str, secret: str | None = None) -> None:
    """Write `released_reads` to a new table. Rows are sorted by subject, so their order tells nothing of read ids."""
    released_reads(lake, manifest, secret).sortWithinPartitions("subject", "day_no", "dna_sequence").write.parquet(path)
