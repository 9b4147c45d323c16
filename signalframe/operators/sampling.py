"""Per-label balancing of training samples and staging of the training set.

A label group can hold a third of all rows, so no operator here sorts or
collects a label's rows in one task. The exact caps work on small summaries
instead (one row per file, or per label and line position), take running
totals there with a range-partitioned prefix sum, and then filter the
samples where they are, with a join that adaptive execution turns into a
broadcast once it has measured the summary.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalframe import workspace
from signalframe.functions import text as tx

#: Training samples kept per label by the full-size jobs and by the small trials.
LABEL_CAP = 100_000
TRIAL_LABEL_CAP = 2_000


def running_total(
    df: DataFrame, group: list[str], order: list[str], weight: str, partitions: int | None = None
) -> DataFrame:
    """Add ``_before``: the sum of ``weight`` over rows earlier in ``order`` within ``group``.

    A prefix sum that no group can pin to one task: rows are range-partitioned
    on ``group + order`` (bounds sampled, so a group holding a third of all
    rows is split over many ranges), summed within each range by a window
    keyed by (range, group), and shifted by the totals of the group's earlier
    ranges, which come from a table of one row per range and group. The
    ranged rows are checkpointed, so both uses see the same range ids.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *group, *order).withColumn("_pid", F.spark_partition_id())
    within = Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranged = workspace.reliable_checkpoint(
        ranged.withColumn("_local", F.coalesce(F.sum(weight).over(within), F.lit(0)))
    )
    per_range = ranged.groupBy("_pid", *group).agg(F.sum(weight).alias("_part"))
    across = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.withColumn("_offset", F.coalesce(F.sum("_part").over(across), F.lit(0))).drop("_part")
    return (
        ranged.join(offsets, ["_pid", *group])
        .withColumn("_before", F.col("_offset") + F.col("_local"))
        .drop("_pid", "_local", "_offset")
    )


def cap_per_label(samples: DataFrame, cap: int = LABEL_CAP, label: str = "label") -> DataFrame:
    """Keep the first ``cap`` samples of each label in ``(path, row_idx)`` order.

    Plan: count samples per file, then take a running total per label over that
    one-row-per-file table (``running_total``, skew-proof). Files before the cap
    are kept whole. In each label at most one file is cut by it, and only the
    samples of those files are ranked. Smaller labels keep all rows; the result
    does not depend on partitioning or input order. ``samples`` is read three
    times, so it had better be a written table.
    """
    per_file = samples.groupBy(label, "path").agg(F.count(F.lit(1)).alias("_n"))
    room = (
        running_total(per_file, [label], ["path"], "_n")
        .where(F.col("_before") < cap)
        .select("path", (F.lit(cap) - F.col("_before")).alias("_room"), "_n")
    )
    whole = samples.join(room.where("_n <= _room").select("path"), "path", "left_semi")
    rank = F.row_number().over(Window.partitionBy("path").orderBy("row_idx"))
    cut = samples.join(room.where("_n > _room").drop("_n"), "path").withColumn("_rank", rank)
    return whole.unionByName(cut.where("_rank <= _room").drop("_rank", "_room").select(*whole.columns))


def cap_per_label_spread(samples: DataFrame, cap: int = LABEL_CAP, label: str = "label") -> DataFrame:
    """Keep the first ``cap`` samples of each label in ``(row_idx, path)`` order.

    Every recording of a label gives its earliest samples before any gives
    later ones. Counts per ``(label, row_idx)`` locate, per label, the line
    position where the cap runs out; earlier positions are kept whole, and at
    that boundary position the files are ranked by path with a skew-proof
    running count (a hot label can put a third of all files there).
    """
    per_pos = samples.groupBy(label, "row_idx").agg(F.count(F.lit(1)).alias("_n"))
    pos = running_total(per_pos, [label], ["row_idx"], "_n").where(F.col("_before") < cap)
    whole = pos.where(F.col("_before") + F.col("_n") <= cap).select(label, "row_idx")
    edge = pos.where(F.col("_before") + F.col("_n") > cap).select(
        label, "row_idx", (F.lit(cap) - F.col("_before")).alias("_room")
    )
    kept_whole = samples.join(whole, [label, "row_idx"], "left_semi")
    at_edge = samples.join(edge, [label, "row_idx"]).withColumn("_one", F.lit(1))
    kept_edge = (
        running_total(at_edge, [label, "row_idx"], ["path"], "_one")
        .where(F.col("_before") < F.col("_room"))
        .drop("_one", "_room", "_before")
    )
    return kept_whole.unionByName(kept_edge)


def stratified_sample(
    samples: DataFrame, cap: int = LABEL_CAP, label: str = "label", seed: int = 42
) -> DataFrame:
    """Keep each sample of a label with probability ``min(1, cap / n_label)``.

    The draw is a hash of the seed, path and row index, so it repeats under
    the same seed whatever the partitioning, and a recomputed task draws the
    same rows.
    """
    rates = samples.groupBy(label).agg(
        F.least(F.lit(1.0), F.lit(float(cap)) / F.count(F.lit(1))).alias("_p")
    )
    draw = tx.uniform_hash(seed, "path", "row_idx")
    return samples.join(rates, label).where(draw < F.col("_p")).drop("_p")


#: Target rows per partition of a staged training set.
ROWS_PER_PARTITION = 10_000
#: Partitions of a staged training set, at most.
MAX_PARTITIONS = 50


def stage_training(
    df: DataFrame, partitions: int | None = None, keys: tuple[str, ...] = ("path", "row_idx"), most: int = MAX_PARTITIONS
) -> DataFrame:
    """Fix the partitioning and row order of a training set and cut its lineage.

    Hash-partitions on ``keys``, sorts within partitions and checkpoints to
    the shared folder. Fits that iterate over the set reread the checkpoint,
    not the files, and seeded estimators see the same rows in the same order
    on every run. Without ``partitions`` the count is sized from the rows
    alone (about 10,000 per partition, at most ``most``), so that a model does not
    depend on the number of cores, while the
    gradient passes of iterative solvers spread over the cores without
    paying for many near-empty tasks on every pass.
    """
    if partitions is None:
        n_rows = df.count()
        partitions = max(1, min(most, math.ceil(n_rows / ROWS_PER_PARTITION)))
    staged = df.repartition(partitions, *keys).sortWithinPartitions(*keys)
    return workspace.reliable_checkpoint(staged)


def label_column(offset: float = tx.AGE_OFFSET) -> Column:
    return F.col("age") - F.lit(offset)
