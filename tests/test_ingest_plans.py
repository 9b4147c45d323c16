"""Ingest jobs against their DuckDB statements, on sf0.01 and the dirty copy."""

from __future__ import annotations

import pytest

from signalframe.operators import ingest as ing
from signalframe.plans import ingest as plans
from signalframe.sources import tables

from .oracle import assert_same

CASES = [
    ("recording_ingest", plans.RECORDING_INGEST_SQL),
    ("file_version_resolve", plans.FILE_VERSION_RESOLVE_SQL),
    ("recording_scan", plans.RECORDING_SCAN_SQL),
    ("header_label", plans.HEADER_LABEL_SQL),
    ("sample_explode", plans.SAMPLE_EXPLODE_SQL),
    ("recording_row_cap", plans.RECORDING_ROW_CAP_SQL),
    ("channel_parse", plans.CHANNEL_PARSE_SQL),
    ("channel_select", plans.CHANNEL_SELECT_SQL),
    ("label_offset", plans.LABEL_OFFSET_SQL),
    ("quarantine_report", plans.QUARANTINE_REPORT_SQL),
    ("train_eval_load", plans.TRAIN_EVAL_LOAD_SQL),
    ("train_eval_union", plans.TRAIN_EVAL_UNION_SQL),
    ("recording_stats", plans.RECORDING_STATS_SQL),
    ("age_distribution", plans.AGE_DISTRIBUTION_SQL),
    ("subject_overlap_check", plans.SUBJECT_OVERLAP_CHECK_SQL),
    ("duplicate_content_check", plans.DUPLICATE_CONTENT_CHECK_SQL),
    ("quarantine_summary", plans.QUARANTINE_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, folder, sf001, odd):
    data_dir = sf001 if folder == "sf0.01" else odd
    df = getattr(plans, name)(spark, data_dir)
    assert_same(df, sql, data_dir)


@pytest.mark.parametrize("held", [2_000_000, 0])
def test_current_files_read_texts_in_place(spark, odd, tmp_path, monkeypatch, held):
    """Versions are chosen without shuffling texts, unless too many deliveries are superseded."""
    monkeypatch.setattr(tables, "MOST_SUPERSEDED", held)
    for split in tables.SPLITS:
        name = f"{split}_files.parquet"
        spark.read.parquet(f"{odd}/{name}").repartition(16).write.parquet(f"{tmp_path}/{name}")
    samples = ing.ingest(tables.current_files(spark, str(tmp_path)))
    plan = samples._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange" in line and "BroadcastExchange" not in line]
    assert bool(shuffles) == (held == 0)
    assert_same(samples, plans.RECORDING_INGEST_SQL, odd)


def test_equal_deliveries_count_once(spark, tmp_path):
    """Of repeats and corrections one delivery stays, wherever it is stored."""
    rows = [("train/a.csv", 1, "old"), ("train/a.csv", 2, "new"), ("train/a.csv", 2, "new"), ("train/b.csv", 1, "only")]
    files = spark.createDataFrame(rows, "path string, day int, content string").selectExpr(
        "path", "timestamp_seconds(day) as modified_at", "content"
    )
    files.repartition(4).write.parquet(f"{tmp_path}/train_files.parquet")
    got = tables.current_files(spark, str(tmp_path), ("train",)).select("path", "content").collect()
    assert sorted(map(tuple, got)) == [("train/a.csv", "new"), ("train/b.csv", "only")]
