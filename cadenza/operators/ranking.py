"""Ranking operators: global top-n with deterministic ties, and per-group top-n."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import ensure_checkpoint_dir


def top_n(df: DataFrame, n: int, score: str, tie_breaks: Sequence[str]) -> DataFrame:
    """The n rows with the highest ``score``; ties broken by ``tie_breaks`` ascending,
    NULL first. Planned as a per-partition top-n followed by one small merge."""
    order = [F.col(score).desc()] + [F.col(c).asc_nulls_first() for c in tie_breaks]
    return df.orderBy(*order).limit(n)


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                name: str = "rank", keep: int | None = None, dense: bool = False) -> DataFrame:
    """Add a rank column (with gaps, or dense) per ``partition``; keep rank <= ``keep``.

    Filtering directly on the rank lets Spark push a partial group limit below
    the shuffle, so a group holding a large share of the rows is cut to its top
    rows inside each map task instead of being sorted whole in one task.
    """
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    fn = F.dense_rank() if dense else F.rank()
    out = df.withColumn(name, fn.over(w))
    if keep is not None:
        out = out.filter(F.col(name) <= keep)
    return out


def first_per_group(df: DataFrame, partition: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per group: the first by ``order`` (which must break every tie)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return (df.withColumn("_position", F.row_number().over(w))
            .filter(F.col("_position") == 1).drop("_position"))


def count_below(df: DataFrame, value: str, below: str = "_below", ties: str = "_ties") -> DataFrame:
    """Add, to every row, how many rows have a strictly smaller ``value`` and how
    many share it: the pieces of any rank (min rank = below + 1, average rank =
    below + (ties + 1) / 2). NULL values get NULL.

    Distributed without a single-partition window: rows are reduced to distinct
    values, range-partitioned and counted cumulatively inside each range; only
    one total per range (bounded by the partition count) is prefix-summed
    globally, and the offsets are joined back.
    """
    counts = (df.filter(F.col(value).isNotNull()).groupBy(value)
              .agg(F.count(F.lit(1)).alias(ties)))
    # Two range shuffles could draw different bounds, so both uses below read one result.
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (counts.repartitionByRange(value).withColumn("_range", F.spark_partition_id())
              .checkpoint())
    local_w = (Window.partitionBy("_range").orderBy(value)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("_local", F.coalesce(F.sum(ties).over(local_w), F.lit(0)))
    totals = local.groupBy("_range").agg(F.sum(ties).alias("_range_rows"))
    offset_w = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_range_rows").over(offset_w),
                                                      F.lit(0)))
    ranks = (local.join(F.broadcast(offsets.select("_range", "_offset")), "_range")
             .select(value, (F.col("_offset") + F.col("_local")).alias(below), ties))
    return df.join(ranks, value, "left")


def distributed_rank(df: DataFrame, score: str, name: str = "rank") -> DataFrame:
    """Add the rank (with gaps) of every row by ``score``, highest first, without gathering
    the rows in one task. The rows are checkpointed, as ranking reads them twice."""
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.withColumn("_order", -F.col(score)).checkpoint()
    return (count_below(rows, "_order").withColumn(name, (F.col("_below") + 1).cast("int"))
            .drop("_order", "_below", "_ties"))
