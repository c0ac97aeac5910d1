"""Rankings, running totals and order statistics that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.joins import join_groups
from tillroll.workspace import materialize


def first_rows(df: DataFrame, n: int | None, *order: str | Column) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order``, or all rows if ``n`` is None."""
    sorted_df = df.orderBy(*order)
    return sorted_df if n is None else sorted_df.limit(n)


def first_in_groups(
    df: DataFrame, group: str, n: int, *order: str | Column
) -> DataFrame:
    """Return the first ``n`` rows per group by ``order``, with the row number in ``place``.

    For ``n`` up to 1,000, Spark applies the limit before the shuffle as well.
    """
    row_number = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def filter_top_groups(
    df: DataFrame, keys: Sequence[str], measure: Column, n: int | None
) -> DataFrame:
    """Keep the rows of the top ``n`` groups by ``measure``, breaking ties by ascending key.

    An exact distinct count shuffles nearly every row. Pre-filtering the groups by a plain sum
    trades that shuffle for a second scan.
    """
    if n is None:
        return df
    totals = df.groupBy(*keys).agg(measure.alias("_measure"))
    top_keys = first_rows(totals, n, F.desc("_measure"), *keys).select(*keys)
    return join_groups(df, top_keys, keys, "left_semi")


def with_running_totals(
    df: DataFrame,
    order: Sequence[str | Column],
    amounts: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each amount's running sum as ``<name>`` and its group total as ``<name>_total``.

    ``order`` must be unique in each ``within`` group. Rows are range-partitioned into evenly sized
    slices that are summed independently, so only one subtotal per slice is accumulated across the
    group. The slices are materialized first, because the sampled partition boundaries could change
    on recomputation.
    """
    partitioned = _range_partition(df.withColumns(dict(amounts)), order, within)
    partition_keys = [*within, "_slice"]

    group_window = Window.partitionBy(*within).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            *partition_keys,
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in amounts
            ),
            *(F.sum(name).over(full_window).alias(f"{name}_total") for name in amounts),
        )
    )

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: F.sum(name).over(running_window) + F.coalesce(f"_before_{name}", F.lit(0))
        for name in amounts
    }
    return (
        join_groups(partitioned, offsets, partition_keys)
        .withColumns(running_totals)
        .drop("_slice", *(f"_before_{name}" for name in amounts))
    )


def with_running_sum_and_minima(
    df: DataFrame, order: Sequence[str | Column], delta_col: str, within: Sequence[str]
) -> DataFrame:
    """Add ``level``, the running sum of ``delta_col``, and its prefix and suffix minima.

    ``lowest_before`` is null for a group's first row, and ``lowest_from`` includes the current row.
    Like ``with_running_totals``, this processes each range partition independently.
    """

    def with_minima(
        levels: DataFrame, keys: Sequence[str], order_col: str, names: Sequence[str]
    ):
        for name, direction in zip(names, (F.asc, F.desc)):
            window = Window.partitionBy(*keys).orderBy(direction(order_col))
            preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
            levels = levels.withColumn(name, F.min("level").over(preceding_window))
        return levels

    partition_keys = [*within, "_slice"]
    row_window = Window.partitionBy(*partition_keys).orderBy(*order)
    running_window = row_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_sums = _range_partition(df, order, within).withColumns(
        {
            "level": F.sum(delta_col).over(running_window),
            "_place": F.row_number().over(row_window),
        }
    )

    group_window = Window.partitionBy(*within).orderBy("_slice")
    partition_stats = (
        local_sums.groupBy(*partition_keys)
        .agg(F.sum(delta_col).alias("_total"), F.min("level").alias("level"))
        .withColumn("_base", F.sum("_total").over(group_window) - F.col("_total"))
        .withColumn("level", F.col("_base") + F.col("level"))
        .transform(with_minima, within, "_slice", ["_earlier", "_later"])
        .drop("_total", "level")
    )
    offset = F.col("_base")
    local_minima = with_minima(
        local_sums, partition_keys, "_place", ["_before", "_after"]
    )
    return join_groups(local_minima, partition_stats, partition_keys).select(
        *df.columns,
        (offset + F.col("level")).alias("level"),
        F.least(offset + F.col("_before"), "_earlier").alias("lowest_before"),
        F.least(offset + F.least("level", "_after"), "_later").alias("lowest_from"),
    )


def _range_partition(
    df: DataFrame, order: Sequence[str | Column], within: Sequence[str]
) -> DataFrame:
    partitioned = df.repartitionByRange(*within, *order)
    return materialize(partitioned.withColumn("_slice", F.spark_partition_id()))


def value_distribution(
    df: DataFrame, value_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact cumulative distribution of non-null ``value_col`` per ``within`` group.

    Returns one row per distinct value, with its count (``occurrences``), cumulative count
    (``at_or_below``) and group size (``population``). Equal values are aggregated before the
    shuffle, so ties add no shuffle cost.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*within, value_col)
        .agg(F.count("*").alias("occurrences"))
    )
    return with_running_totals(
        counts, [value_col], {"at_or_below": F.col("occurrences")}, within
    ).withColumnRenamed("at_or_below_total", "population")


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Build an aggregate over a ``value_distribution`` that returns the value at ``rank``.

    Ranks are 1-based, and fractional ranks are rounded up.
    """
    return F.min(F.when(F.col("at_or_below") >= rank, F.col(value_col)))
