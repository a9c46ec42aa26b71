"""Ordering, numbering and batching of sample tables.

A global ``row_number()`` window moves every row into one task. Instead,
:func:`ordered_positions` range-partitions the rows by the ordering key, numbers
them inside each task, and adds each task's starting offset, which comes from a
table with one row per (task, group): small by construction, since it is bounded
by the number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanflow.sources import store


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin the rows over more tasks when the input has too few partitions.

    Small inputs often arrive as one Parquet row group, i.e. one task, which would
    run per-image kernels serially. Inputs that already have enough partitions
    are left alone, so large scans pay no shuffle. Pass the bare scan of a table:
    asking a plan with shuffles for its partitions would run them.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def ordered_positions(
    df: DataFrame,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    position_col: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows from 0 within each group in ascending ``order_by`` order.

    ``order_by`` must identify rows uniquely within a group, so the numbering is
    deterministic and a recomputed task yields the same positions.
    """
    spark: SparkSession = df.sparkSession
    keys = [*group_by, *order_by]
    n = num_partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    # Range bounds come from a sample seeded by the RDD id, so two evaluations
    # of the same plan can cut differently. A reliable checkpoint (in the
    # session's shared checkpoint folder) fixes one cut for both uses below and
    # for any recomputation after a lost executor.
    store.work_root(spark)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint(eager=True)
    # One row per (partition, group): where the group starts inside the task and
    # how many rows it has there.
    starts = tagged.groupBy("_pid", *group_by).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    w = Window.partitionBy(*group_by).orderBy("_pid") if group_by else Window.orderBy("_pid")
    offsets = starts.select(
        "_pid",
        *group_by,
        "_first",
        (F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, subset=["_before"])
    joined = tagged.join(offsets, ["_pid", *group_by])
    return joined.select(
        *df.columns,
        (F.col("_before") + F.col("_mid") - F.col("_first")).cast("long").alias(position_col),
    )


def shuffle_key(seed: int, epoch: Column | int, item: str) -> Column:
    """A reproducible pseudo-random sort key from a seed, an epoch and an item id."""
    return F.xxhash64(F.lit(int(seed)), F.lit(epoch) if isinstance(epoch, int) else epoch, F.col(item))

