"""Balancing and channel queries against DuckDB statements, and laws of the approximate ones."""

from __future__ import annotations

import math

import pytest

from signalframe.plans import balance
from signalframe.plans.ingest import CURRENT_FILES_SQL

from .oracle import duckdb_rows


def _label_counts(data_dir):
    sql = "WITH " + CURRENT_FILES_SQL + "SELECT age - 11 AS label, count(*) FROM samples WHERE split = 'train' GROUP BY 1"
    return dict(duckdb_rows(sql, data_dir)[1])


def test_stratified_sample_bounds(spark, sf001):
    n = _label_counts(sf001)
    rows = balance.stratified_balance_sample(spark, sf001).groupBy("label").count().collect()
    spark_counts = {r["label"]: r["count"] for r in rows}
    for label, total in n.items():
        p = min(1.0, 100_000 / total)
        k = spark_counts.get(label, 0)
        assert abs(k - total * p) <= 4 * math.sqrt(total * p * (1 - p)) + 1
        if total <= 100_000:
            assert k == total
    df = balance.stratified_balance_sample(spark, sf001)
    assert df.count() == df.select("path", "row_idx").distinct().count()


def test_stratified_sample_cap_bites(spark, sf001):
    """With a small cap the draw is a real sample: bounded, repeatable, partition-independent."""
    from signalframe.operators import sampling as smp

    s = balance.labelled_samples(spark, sf001, ("train",))
    a = smp.stratified_sample(s, cap=50, seed=7)
    b = smp.stratified_sample(s.repartition(3), cap=50, seed=7)
    ka = sorted(a.select("path", "row_idx").collect())
    kb = sorted(b.select("path", "row_idx").collect())
    assert ka == kb
    n = {r["label"]: r["count"] for r in s.groupBy("label").count().collect()}
    k = {r["label"]: r["count"] for r in a.groupBy("label").count().collect()}
    for label, total in n.items():
        p = min(1.0, 50 / total)
        assert abs(k.get(label, 0) - total * p) <= 4 * math.sqrt(total * p * (1 - p)) + 1


def test_small_caps_match_window(spark, sf001):
    """The per-file running-total cap equals a row_number window, for caps that bite."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from signalframe.operators import sampling as smp

    s = balance.labelled_samples(spark, sf001, ("train",))
    for cap in (1, 7, 150, 1000):
        w = Window.partitionBy("label").orderBy("path", "row_idx")
        ref = s.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= cap).select("path", "row_idx")
        got = smp.cap_per_label(s, cap).select("path", "row_idx")
        assert sorted(got.collect()) == sorted(ref.collect())
        w2 = Window.partitionBy("label").orderBy("row_idx", "path")
        ref2 = s.withColumn("rn", F.row_number().over(w2)).where(F.col("rn") <= cap).select("path", "row_idx")
        got2 = smp.cap_per_label_spread(s, cap).select("path", "row_idx")
        assert sorted(got2.collect()) == sorted(ref2.collect())


def test_running_total_splits_a_hot_group(spark):
    """A group holding most rows is spread over several ranges and still sums exactly."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from signalframe.operators import sampling as smp

    rows = [("hot", f"p{i:05d}", (i % 7) + 1) for i in range(900)] + [
        (f"g{i % 5}", f"p{i:05d}", (i % 3) + 1) for i in range(100)
    ]
    df = spark.createDataFrame(rows, "label string, path string, n long")
    got = smp.running_total(df, ["label"], ["path"], "n", partitions=6)
    pids = (
        df.repartitionByRange(6, "label", "path")
        .where(F.col("label") == "hot")
        .select(F.spark_partition_id().alias("p"))
        .distinct()
        .count()
    )
    assert pids > 1
    w = Window.partitionBy("label").orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    ref = df.withColumn("_before", F.coalesce(F.sum("n").over(w), F.lit(0)))
    assert sorted(got.collect()) == sorted(ref.collect())
