"""Patient alerts over many batches and restarts, and late messages accounted for against a real stream."""

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from phredflow import schemas, tables
from phredflow.operators.bus_order import late_row_drops
from phredflow.operators.qc import qc_transform, scored_messages
from phredflow.plans import streams
from phredflow.streaming import alerts, queries

ONCE = {"availableNow": True}


@pytest.fixture(scope="module")
def messages(spark):
    # Made-up messages of three bus partitions over four days, every ninth of them up to three days late.
    start = datetime(2026, 3, 2, 8, tzinfo=timezone.utc)
    rows = []
    for partition in range(3):
        for offset in range(60):
            late = timedelta(hours=(7 * offset) % 70) if offset % 9 == 8 else timedelta()
            text = f"@r{partition}:{offset}\nACGT\n+\n{'IIII' if offset % 4 else '!!!!'}"
            rows.append((None, text.encode(), "reads", partition, offset, start + timedelta(hours=1.5 * offset, minutes=partition) - late, 0))
    return spark.createDataFrame(rows + rows[::7], schemas.ENVELOPE)


def test_counted_and_dropped_messages_are_all_messages(spark):
    folder = tables_dir("sf0.01")
    dropped = streams.late_row_drops(spark, folder)
    metrics = spark.read.parquet(dropped.inputFiles()[0].rsplit("/dropped/", 1)[0] + "/metrics")
    every = scored_messages(tables.bus_messages(spark, folder)).dropDuplicates(schemas.MESSAGE_KEY)
    days = {r.day: r.n for r in every.groupBy(F.to_date("timestamp").alias("day")).agg(F.count("*").alias("n")).collect()}
    found = Counter({r.window_start.date(): r.n_reads for r in metrics.collect()})
    late = Counter({r.day: r.n for r in dropped.groupBy(F.to_date("window_start").alias("day")).agg(F.count("*").alias("n")).collect()})
    assert late.total() > 0
    assert found + late == days
