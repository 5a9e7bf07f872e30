"""Streaming jobs: results independent of micro-batch cuts, idempotent batch writes,
file streams equal to batch ingest."""

import os

import pytest

from conftest import tables_dir
from phredflow import tables
from phredflow.operators.qc import qc_transform
from phredflow.plans import files, streams
from phredflow.schemas import MESSAGE_KEY
from phredflow.sources import fastq_files, serving_cells
from rows import assert_same_rows, spark_rows

ONCE = {"availableNow": True}


@pytest.fixture(scope="module")
def export(spark):
    return tables.bus_messages(spark, tables_dir("odd"))


@pytest.fixture(scope="module")
def landing(spark, export, tmp_path_factory):
    # Several files, each holding whole partitions, so exported copies share a file.
    path = str(tmp_path_factory.mktemp("landing"))
    export.repartition(4, "partition").write.mode("overwrite").parquet(f"{path}/bus")
    return f"{path}/bus"


def test_file_stream_gives_the_batch_records(spark):
    folder = tables_dir("sf0.001")
    streamed = streams.fastq_file_stream(spark, folder)
    batch = fastq_files.fastq_records(files.landed(spark, folder)).select(*streamed.columns)
    assert_same_rows(spark_rows(streamed), spark_rows(batch))


def test_stream_batch_latency_reads_the_whole_export(spark, export):
    report = streams.stream_batch_latency(spark, tables_dir("odd"))
    totals = {r.sink: r.n for r in report.groupBy("sink").agg({"num_input_rows": "sum"}).toDF("sink", "n").collect()}
    assert totals == {"lake": export.count(), "serving": export.count()}


def test_windowed_stream_gives_the_same_rows_under_the_rocksdb_state_store(spark):
    from phredflow.session import SESSION_CONF

    key = "spark.sql.streaming.stateStore.providerClass"
    rocks = spark.newSession()
    rocks.conf.set(key, SESSION_CONF[key])
    rocks.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    on_rocks = streams.live_metrics(rocks, tables_dir("odd"))
    on_default = streams.live_metrics(spark, tables_dir("odd"))
    assert on_default.count() > 0
    assert_same_rows(spark_rows(on_rocks), spark_rows(on_default))


def test_each_read_is_scored_once(spark, export):
    plan = qc_transform(export)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("aggregate(") == 1


@pytest.mark.parametrize("text", ["34.5d", "abc", ""])
def test_serving_scan_rejects_cells_that_are_no_numbers(spark, text):
    # Made-up cell with a quality that is not a number.
    cells = spark.createDataFrame([(b"r1", "cf1", "quality", 1, text.encode())], "row_key binary, family string, qualifier string, version long, value binary")
    with pytest.raises(Exception, match="not a number"):
        serving_cells.serving_scan(cells).collect()
