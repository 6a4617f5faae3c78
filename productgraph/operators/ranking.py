"""Positions and top-k within groups, safe for groups that hold most rows.

``row_number`` over ``Window.partitionBy(key)`` sorts a whole group inside one
task.  Catalog groups are heavily skewed (one group or category may hold most
products), so unbounded rankings use ``positions_within`` instead: rows are
range-partitioned on (group, order), each partition is sorted and numbered
locally, and per-partition counts (a table no larger than partitions plus
groups) give every partition its offset inside each group.

Bounded rankings (top k) use ``top_k_within``: a ``row_number`` filtered to a
literal k, which Spark runs as a partial per-partition limit before the shuffle
and a final limit after it, so no task ever holds more than k rows per group
per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from productgraph.session import reliable_checkpoint, shuffle_partitions

_LOCAL_BITS = 33  # monotonically_increasing_id = partition index << 33 | row index


def positions_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                     name: str = "position") -> DataFrame:
    """Add the 1-based place of each row inside its group under ``order``.

    ``order`` must make the order total within a group (end it with a unique
    column) unless tied rows are interchangeable.  An empty ``group_cols``
    ranks the whole DataFrame.
    """
    group_cols = list(group_cols)
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    n = shuffle_partitions(df.sparkSession)
    numbered = (df.repartitionByRange(n, *keys)
                .sortWithinPartitions(*keys)
                .withColumn("_row_id", F.monotonically_increasing_id()))
    # Counts and rows below must see the same partitioning: materialise once.
    numbered = reliable_checkpoint(numbered)
    numbered = (numbered
                .withColumn("_part", F.shiftright("_row_id", _LOCAL_BITS))
                .withColumn("_idx", F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    aliases = {c: f"_g{i}" for i, c in enumerate(group_cols)}
    counts = (numbered.groupBy("_part", *group_cols)
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first")))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_part").alias("_opart"),
        *[F.col(c).alias(a) for c, a in aliases.items()],
        F.col("_first"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    cond = [numbered["_part"] == offsets["_opart"]]
    cond += [numbered[c].eqNullSafe(offsets[a]) for c, a in aliases.items()]
    joined = numbered.join(offsets, cond, "inner")
    position = (F.col("_before") + F.col("_idx") - F.col("_first") + 1).cast("long")
    return joined.withColumn(name, position).drop(
        "_row_id", "_part", "_idx", "_opart", "_first", "_before", *aliases.values())


def top_k_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                 name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` and number them 1..k."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= F.lit(int(k)))


def fill_forward(df: DataFrame, group_cols: Sequence[str], order_col: str, marker: str,
                 name: str) -> DataFrame:
    """Carry the last non-NULL ``marker`` (in ``order_col`` order) forward within each group.

    ``order_col`` may be any orderable column, a struct included, and should
    be unique within a group.  Rows are range-partitioned on (group, order),
    each partition fills locally, and the last marker of the nearest earlier
    partition of the group fills the rows before the partition's own first
    marker.  No group is ever gathered into one task.
    """
    group_cols = list(group_cols)
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + [F.col(order_col).asc()]
    n = shuffle_partitions(df.sparkSession)
    parted = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id()))
    parted = reliable_checkpoint(parted)
    local_w = (Window.partitionBy("_part", *group_cols).orderBy(order_col)
               .rowsBetween(Window.unboundedPreceding, 0))
    local = parted.withColumn("_local", F.last(marker, ignorenulls=True).over(local_w))
    aliases = {c: f"_g{i}" for i, c in enumerate(group_cols)}
    last = parted.groupBy("_part", *group_cols).agg(
        F.max_by(marker, F.when(F.col(marker).isNotNull(), F.col(order_col))).alias("_last"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select(F.col("_part").alias("_cpart"), *[F.col(c).alias(a) for c, a in aliases.items()],
                        F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    cond = [local["_part"] == carry["_cpart"]] + [local[c].eqNullSafe(carry[a]) for c, a in aliases.items()]
    return (local.join(carry, cond, "left")
            .withColumn(name, F.coalesce(F.col("_local"), F.col("_carry")))
            .drop("_part", "_local", "_cpart", "_carry", *aliases.values()))
