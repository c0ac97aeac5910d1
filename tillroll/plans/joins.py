"""Null-safe and as-of join helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.workspace import materialize


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, matching ``groupBy`` semantics.

    Only the left side's join keys are kept, so ``how`` must be an inner join or any left join type.

    Also use this to join group aggregates back to their rows. Adaptive query execution splits a
    skewed key only if both sides come directly from a shuffle. A plain join would reuse the
    aggregate's partitioning and send all rows for that key to one task; this join prevents that.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    event_time: str,
) -> DataFrame:
    """Join each probe row to the latest event with the same key at or before ``probe_time``.

    Timestamp ties are broken by the highest values in the remaining event columns. Probes with no
    matching event or a null key get nulls.

    To avoid joining each probe to all earlier events, both inputs are unioned into a timeline per
    key. One window forward-fills events within each day, and a second fills across days. Even for
    a skewed key, a window partition holds only one day's distinct timestamps or one row per day.
    """
    value_cols = [name for name in events.columns if name not in (*keys, event_time)]
    probe_rows = probes.select(
        *keys, F.col(probe_time).alias("_time"), F.lit(True).alias("_asked")
    )
    event_rows = join_groups(
        events, probes.select(*keys).distinct(), keys, "left_semi"
    ).select(
        *keys,
        F.col(event_time).alias("_time"),
        F.struct(event_time, *value_cols).alias("_event"),
    )
    timeline = materialize(
        probe_rows.unionByName(event_rows, allowMissingColumns=True)
        .filter(F.col("_time").isNotNull())
        .groupBy(*keys, "_time")
        .agg(F.max("_event").alias("_event"), F.max("_asked").alias("_asked"))
        .withColumn("_day", F.col("_time").cast("date"))
    )

    intraday_window = Window.partitionBy(*keys, "_day").orderBy("_time")
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_events = (
        timeline.groupBy(*keys, "_day")
        .agg(F.max("_event").alias("_event"))
        .select(
            *keys, "_day", F.max("_event").over(prior_days_window).alias("_carried")
        )
    )
    matched_events = (
        timeline.withColumn("_event", F.max("_event").over(intraday_window))
        .filter("_asked")
        .join(prior_events, [*keys, "_day"])
        .withColumn("_event", F.coalesce("_event", "_carried"))
        .select(*keys, F.col("_time").alias(probe_time), "_event.*")
    )
    return probes.join(matched_events, [*keys, probe_time], "left")
