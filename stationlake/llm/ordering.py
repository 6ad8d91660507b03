"""Running sums over ordered groups, however large a group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.llm.staging import narrow_join, stage


def group_key(value: Column) -> Column:
    """A text that is never null and sorts like ``value`` as text, with null first."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def running_sums(rows: DataFrame, group: str, order: list[str], **summed: Column) -> DataFrame:
    """Add sums over the rows of each group, up to and including each row, in the given order.

    For each sum ``name`` comes the running sum as ``name`` and that of the
    whole group as ``name_total``.  ``group`` must not be null; rows that are
    equal in ``order`` follow each other in any order.  The rows are cut into
    slices of the global order, so a group that holds most rows is spread
    over many tasks, and only one sum for each group and slice is combined.
    Built-in DataFrame functions only.
    """
    slices = stage(rows.select("*", *[value.cast("long").alias(f"_{name}") for name, value in summed.items()])
                   .repartitionByRange(group, *order).withColumn("_slice", F.spark_partition_id()), "slices")
    of_group = Window.partitionBy(group)
    before = of_group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = slices.groupBy("_slice", group).agg(*[F.sum(f"_{name}").alias(name) for name in summed])
    offsets = stage(sums.select("_slice", group, *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{name}_before")
                                                   for name in summed],
                                *[F.sum(name).over(of_group).alias(f"{name}_total") for name in summed]), "slice-sums")
    so_far = Window.partitionBy("_slice", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = slices.select("*", *[F.sum(f"_{name}").over(so_far).alias(name) for name in summed])
    return narrow_join(within, offsets, ["_slice", group]).select(
        *rows.columns, *[(F.col(name) + F.col(f"{name}_before")).alias(name) for name in summed],
        *[f"{name}_total" for name in summed])
