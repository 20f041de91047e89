"""Small building blocks shared by the operators: numbering rows in a global order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripframe.sources.intermediate import saved


def global_seq(df: DataFrame, order: list[str], name: str = "seq") -> DataFrame:
    """Number all rows 1..n by the columns in ``order`` (ascending, nulls first, NaN
    last), without gathering them in one task.

    Rows are dealt once into sorted ranges and stored in the shared folder, each with
    its range and its place there.  The stored places never change, so a lost task
    can't renumber rows.  The counts of the ranges before it (one row for each range)
    then give a row's number.  Rows tied on every order column are interchangeable, so
    ties may be numbered either way.  This function starts the sorting job itself.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by = [F.col(c).asc_nulls_first() for c in order]
    # Spark's increasing ids hold the partition above bit 33 and the place in it below.
    placed = df.repartitionByRange(ranges, *by).sortWithinPartitions(*by).withColumn("_id", F.monotonically_increasing_id())
    stored = saved(placed, "numbered").withColumn("_range", F.shiftright("_id", 33))
    counts = stored.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    place = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (stored.join(F.broadcast(offsets), "_range").withColumn(name, F.col("_before") + place)
            .drop("_range", "_id", "_before"))


def grouped_seq(df: DataFrame, group: str, order: list[str], name: str = "seq") -> DataFrame:
    """Number rows 1..n within each ``group`` value in the given order.

    Uses ``global_seq`` over (group, order) and subtracts each group's first
    position, so one very large group is still spread over many tasks.  These positions
    are stored, so Spark knows their size and sends few of them to the rows, not the rows
    through another shuffle.
    """
    numbered = global_seq(df, [group, *order], name="_g")
    firsts = saved(numbered.groupBy(group).agg(F.min("_g").alias("_g0")), "firsts")
    return numbered.join(firsts, on=group).withColumn(name, F.col("_g") - F.col("_g0") + 1).drop("_g", "_g0")
