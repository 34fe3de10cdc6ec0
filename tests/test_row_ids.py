"""Dense row numbers follow the order over any number of blocks and groups of blocks."""

from __future__ import annotations

import re
import tempfile

import numpy as np

from reelstat.operators import row_ids


def test_numbers_are_dense_over_many_groups(spark, monkeypatch):
    monkeypatch.setattr(row_ids, "BLOCKS_PER_GROUP", 5)
    places = np.unique(np.random.default_rng(2).integers(0, 20_000, 3_000)).tolist()
    rows = spark.createDataFrame([(p,) for p in places], "place long").repartition(7)
    got = row_ids.dense_row_ids(rows, "id", ["place"], row_ids.position_blocks("place", 100))
    assert sorted((r.place, r.id) for r in got.collect()) == [(p, k + 1) for k, p in enumerate(places)]


def test_only_groups_of_blocks_are_ordered_in_one_task(spark):
    rows = spark.range(100).withColumnRenamed("id", "place")
    plan = row_ids.dense_row_ids(rows, "id", ["place"], row_ids.position_blocks("place", 10))
    windows = re.findall(r"windowspecdefinition\(([^)]*)", plan._jdf.queryExecution().optimizedPlan().toString())
    whole = [w for w in windows if re.match(r"\S+ ASC", w)]  # ordered without a partition
    assert len(windows) == 3 and len(whole) == 1 and whole[0].startswith("__group")


def test_file_rows_are_numbered_in_file_order_without_moving_them(spark):
    folder = tempfile.mkdtemp(prefix="reelstat-lines-")
    spark.range(1, 5001, 1, 3).selectExpr("lpad(id, 12, '0') AS place").write.mode("overwrite").csv(folder, header=True)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    spark.conf.set("spark.sql.files.openCostInBytes", "100")
    try:
        numbered = row_ids.file_order_ids(spark.read.csv(folder, header=True), "line_no")
        assert [(int(r.place), r.line_no) for r in numbered.orderBy("place").collect()] == [(k, k) for k in range(1, 5001)]
        assert "row_number" not in numbered._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
