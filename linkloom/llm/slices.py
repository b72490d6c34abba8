"""Joins of rows to a value of their group, where one group may hold a large part of all rows.

A plain join deals every row of a group to one task. Here a group's rows are dealt
into slices, and its value is copied to those slices that it has rows in: a group of
two rows has at most two, a large one all ``SLICES``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICES = 32


def slice_of(*columns: str) -> Column:
    """The slice of a row, by a hash of ``columns``; these should differ within a group."""
    return F.pmod(F.xxhash64(*columns), F.lit(SLICES)).cast("int")


def slices_held(*columns: str) -> Column:
    """Aggregate: the slices in which a group has rows, as the bits of an integer."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1), slice_of(*columns))).alias("slices")


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], by: list[str], how: str = "inner") -> DataFrame:
    """``rows`` joined to ``groups``, which has one row for each combination of ``keys``.

    ``groups`` brings the column ``slices``, made by ``slices_held(*by)`` over at least
    the same rows. Rows with a null key match nothing.
    """
    each = groups.withColumn("__slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
    each = each.where(F.getbit("slices", F.col("__slice")) == 1).drop("slices")
    return rows.withColumn("__slice", slice_of(*by)).join(each, [*keys, "__slice"], how).drop("__slice")
