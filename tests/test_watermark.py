"""The watermarked windows of a feed do not depend on how many files hold it."""

from __future__ import annotations

from pyspark.sql import functions as F

from signalframe.streaming.feed import feed_watermark_windows


def test_one_file_and_many_files_give_the_same_windows(spark, sf0001, tmp_path):
    feed = spark.read.parquet(f"{sf0001}/sample_feed.parquet")
    found = []
    for n in (1, 40):
        feed.repartition(n).write.parquet(f"{tmp_path}/{n}/sample_feed.parquet")
        rows = feed_watermark_windows(spark, f"{tmp_path}/{n}")
        keys = [c for c, t in rows.dtypes if "double" not in t]
        found.append(rows.select(F.sort_array(F.array(*[F.col(c).cast("string") for c in keys])).alias("k")).orderBy("k").collect())
    assert found[0] == found[1] and found[0]
