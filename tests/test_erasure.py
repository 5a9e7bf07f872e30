"""Erasure of a patient's reads from all stores, and snapshots that replace the serving table."""

import pytest
from phredflow.operators.qc import qc_transform
from phredflow.schemas import MESSAGE_KEY
from phredflow.sources.erasure import lines_among

# Made-up messages: header, whether a second record of another read follows it, and the day.
READS = [("@a1 x", "", 0), ("@b1", "", 0), ("@b1", "\n@a2\nACGT\n+\nIIII", 1), (" @a3\t\r", "", 1), ("@c1", "", 2), ("@A1 x", "", 2), ("@a1 x", "", 3), ("", "", 3), ("@", "", 3)]


def test_common_lines_are_found_without_gathering_them_in_one_task(spark):
    lines = spark.range(0, 8000, 1, 8).selectExpr("id", "CASE WHEN id % 2 = 0 THEN '+' WHEN id % 4 = 1 THEN 'N' ELSE concat('r', id) END AS line")
    wanted = spark.createDataFrame([("+",), ("r3",), ("r7999",), ("r1",)], "line string")
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        found = lines_among(lines, wanted).selectExpr("id", "line", "spark_partition_id() AS task").collect()
    finally:
        spark.conf.set(name, before)
    assert sorted(row.id for row in found) == sorted([*range(0, 8000, 2), 3, 7999])
    assert len({row.task for row in found if row.line == "+"}) == 8
