"""Mix sources to target weights by entropy balancing (Hainmueller, 2012).

Sampling rates minimize the KL divergence from sampling every document once, subject to meeting each
source's target word count and preserving the corpus's mean log document length. They have the form
``min(max_copies, exp(source multiplier + tilt * log length))``, where the Lagrange multipliers
minimize a convex dual. Each Newton step runs one aggregation. Rates are then rounded to integer
copy counts.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import replicate_rows, row_identity, deterministic_uniform
from tillroll.llm.words import WORD_PATTERN
from tillroll.plans.ranking import with_running_totals
from tillroll.workspace import materialize

# The dual has one variable per source, and the driver holds and broadcasts all of them.
MAX_SOURCES = 1_000_000

# The targets can make the mean length constraint infeasible. Bounding the tilt avoids sampling
# only the longest or shortest documents of each source in that case.
MAX_TILT = 1.0
TILT_RIDGE = 0.01
MAX_NEWTON_STEPS = 50
TOLERANCE = 1e-6

_SAMPLING_ORDER = ("turn", "size", "row")

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]


class _Dual(NamedTuple):
    """The dual objective's value, gradient and Hessian terms at given multipliers and tilt."""

    value: float
    slopes: np.ndarray
    tilt_slope: float
    curvatures: np.ndarray
    mixed_curvatures: np.ndarray
    tilt_curvature: float

    def newton_step(self, tilt: float) -> tuple[np.ndarray, float]:
        """Solve the Newton system, which is diagonal except for the tilt's row and column."""
        coupling = self.mixed_curvatures / self.curvatures
        schur_complement = self.tilt_curvature - coupling @ self.mixed_curvatures
        tilt_step = (coupling @ self.slopes - self.tilt_slope) / schur_complement
        tilt_step = np.clip(tilt + tilt_step, -MAX_TILT, MAX_TILT) - tilt
        return -self.slopes / self.curvatures - coupling * tilt_step, float(tilt_step)


def repeating_weights(*pattern: float) -> Weights:
    """Return a weight function that cycles through ``pattern`` over the sources in name order."""
    return lambda sources: list(islice(cycle(pattern), len(sources)))


def capped_targets(weights: np.ndarray, caps: np.ndarray, total: float) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over a cap proportionally."""
    is_uncapped = weights > 0
    while is_uncapped.any():
        remaining = total - caps[~is_uncapped & (weights > 0)].sum()
        allocations = remaining * weights / weights[is_uncapped].sum()
        if not (exceeds_cap := is_uncapped & (allocations > caps)).any():
            return np.minimum(allocations, caps)
        is_uncapped &= ~exceeds_cap
    return caps * (weights > 0)


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row of ``documents`` to include in the mix.

    The mix targets ``share`` times the corpus word count. ``weights`` maps each ``source`` to its
    weight (0 if absent), or is a function that receives all sources in code point order, nulls
    last. The output columns are ``doc_id``, ``size`` (word count of ``text``), ``source_size``,
    ``target`` (per source), ``taken`` (word count across all copies), ``source``, ``rate`` and
    ``copies`` (the rate rounded up or down).

    Null is treated as its own source. Texts with no words get zero copies. Duplicate rows are
    separate documents. Sampling is hash-based, so results are reproducible regardless of
    partitioning. Texts may have any length, other columns are ignored, and empty input returns no
    rows.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes_df = materialize(
        documents.select(
            "doc_id",
            F.col("source").cast("string"),
            word_count.alias("size"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    histogram_df = materialize(
        doc_sizes_df.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    sources = _compute_source_targets(histogram_df, weights, share, max_copies)
    multipliers, log_rate = _solve_dual(
        histogram_df.filter(F.col("size") > 0), sources, max_copies
    )

    rate = F.when(F.col("size") > 0, _sampling_rate(log_rate, max_copies)).otherwise(
        0.0
    )
    joined_df = _with_source_values(
        doc_sizes_df, sources.append_column("multiplier", [multipliers])
    )
    copies_df = _round_to_copies(joined_df.withColumn("rate", rate), seed)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return copies_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def mix_documents(documents: DataFrame, weights: Weights, **kwargs) -> DataFrame:
    """Replicate each row of ``documents`` by its copy count from ``plan_mix``."""
    keyed_df = documents.select(
        row_identity(documents).alias("doc_id"), "source", "text"
    )
    plan_df = plan_mix(keyed_df, weights, **kwargs)
    return replicate_rows(
        documents, plan_df.select(F.col("doc_id").alias("identity"), "copies")
    )


def _compute_source_targets(
    histogram_df: DataFrame, weights: Weights, share: float, max_copies: int
) -> pa.Table:
    """Return ``source``, ``source_size``, ``source_no`` and ``target``, sorted by source name."""
    sizes_df = histogram_df.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = sizes_df.limit(MAX_SOURCES + 1).toArrow().sort_by("source")
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"A mix can weigh at most {MAX_SOURCES:,} sources")
    names = sources["source"].to_pylist()
    sizes = sources["source_size"].to_numpy().astype(float)
    source_weights = np.array(
        weights(names) if callable(weights) else [weights.get(n, 0) for n in names]
    )
    if not (np.isfinite(source_weights) & (source_weights >= 0)).all():
        raise ValueError("Weights must be finite and not negative")
    targets = capped_targets(source_weights, max_copies * sizes, share * sizes.sum())
    indexed_sources = sources.append_column("source_no", [np.arange(len(names))])
    return indexed_sources.append_column("target", [targets])


def _with_source_values(df: DataFrame, sources: pa.Table) -> DataFrame:
    sources_df = df.sparkSession.createDataFrame(sources).withColumnRenamed(
        "source", "name"
    )
    return df.join(
        F.broadcast(sources_df), F.col("source").eqNullSafe(F.col("name"))
    ).drop("name")


def _sampling_rate(log_rate: Column, max_copies: int) -> Column:
    """Return the capped sampling rate, ignoring ``log_rate`` if the target is 0 or at the cap."""
    return (
        F.when(F.col("target") == 0, 0.0)
        .when(F.col("target") >= max_copies * F.col("source_size"), float(max_copies))
        .otherwise(F.least(F.exp(log_rate), F.lit(float(max_copies))))
    )


def _exact_sum(column: Column) -> Column:
    """Sum as decimals so that the result doesn't depend on row order."""
    return F.sum(column.cast("decimal(38, 9)")).cast("double")


def _solve_dual(
    histogram_df: DataFrame, sources: pa.Table, max_copies: int
) -> tuple[np.ndarray, Column]:
    """Minimize the dual and return the multipliers and a log rate expression that uses them."""
    sizes = sources["source_size"].to_numpy()
    targets = sources["target"].to_numpy()
    is_free = (targets > 0) & (targets < max_copies * sizes)
    multipliers = np.log(
        np.divide(targets, sizes, out=np.ones(len(sizes)), where=is_free)
    )
    if not is_free.any():
        return multipliers, F.col("multiplier")
    mean_log_length = (
        histogram_df.agg(_exact_sum(F.col("words") * F.log("size"))).first()[0]
        / sizes.sum()
    )
    log_length = F.log("size") - float(mean_log_length)
    total_target = targets.sum()

    def evaluate_dual(multipliers: np.ndarray, tilt: float) -> _Dual:
        log_rate = F.col("multiplier") + tilt * log_length
        excess = F.greatest(log_rate - math.log(max_copies), F.lit(0.0))
        sampled_words = F.col("words") * _sampling_rate(log_rate, max_copies)
        uncapped = F.when(excess == 0, sampled_words).otherwise(0.0)
        terms = [
            sampled_words * (1 + excess),
            sampled_words,
            sampled_words * log_length,
        ]
        terms += [uncapped, uncapped * log_length, uncapped * log_length * log_length]
        per_source = (
            _with_source_values(
                histogram_df, sources.append_column("multiplier", [multipliers])
            )
            .groupBy("source_no")
            .agg(*(_exact_sum(term).alias(f"sum_{n}") for n, term in enumerate(terms)))
            .toArrow()
        )
        sums = np.zeros((len(terms), len(sizes)))
        sums[:, per_source["source_no"].to_numpy()] = per_source.columns[1:]
        potential, word_counts, moment, *hessian_terms = sums * is_free
        fixed_moment = sums[2].sum() - moment.sum()
        ridge = TILT_RIDGE * total_target
        gradient = word_counts - targets * is_free
        # A source whose rates are all capped has zero curvature. This floor bounds its step size.
        min_curvatures = np.maximum(np.abs(gradient) / 2, TOLERANCE * (targets + 1))
        return _Dual(
            potential.sum()
            - multipliers @ targets
            + tilt * (fixed_moment + ridge * tilt / 2),
            gradient,
            moment.sum() + fixed_moment + ridge * tilt,
            np.maximum(hessian_terms[0], min_curvatures),
            hessian_terms[1],
            hessian_terms[2].sum() + ridge,
        )

    tilt, step_size = 0.0, 1.0
    dual = evaluate_dual(multipliers, tilt)
    for _ in range(MAX_NEWTON_STEPS):
        multiplier_steps, tilt_step = dual.newton_step(tilt)
        if max(np.abs(dual.slopes / (targets + 1)).max(), abs(tilt_step)) <= TOLERANCE:
            break
        candidate = (
            multipliers + step_size * multiplier_steps,
            tilt + step_size * tilt_step,
        )
        if (
            trial := evaluate_dual(*candidate)
        ).value <= dual.value + TOLERANCE**2 * total_target:
            (multipliers, tilt), dual, step_size = candidate, trial, 1.0
        else:
            step_size /= 4
    return multipliers, F.col("multiplier") + tilt * log_length


def _round_to_copies(rates_df: DataFrame, seed: int) -> DataFrame:
    """Add ``copies``: the rate rounded down, plus one for enough rows to reach the source's target.

    Rows are ranked within each source by Pareto sampling (Rosén, 1997), so the probability of an
    extra copy is close to the fractional part of the row's rate.
    """
    base_copies, size = F.floor("rate"), F.col("size")
    fraction = F.col("rate") - base_copies
    uniform = deterministic_uniform("doc_id", "source", "size", F.lit(seed))
    sort_key = F.try_divide(uniform * (1 - fraction), (1 - uniform) * fraction)
    word_counts = {
        "certain": base_copies * size,
        "queued": F.when(fraction > 0, size).otherwise(0),
    }
    ranked_df = with_running_totals(
        rates_df.withColumn("turn", F.coalesce(sort_key, F.lit(math.inf))),
        _SAMPLING_ORDER,
        word_counts,
        ["source_no"],
    )
    remaining_budget = F.col("target") - F.col("certain_total") - F.col("queued") + size
    ranked_df = materialize(ranked_df.withColumn("room", remaining_budget))

    fits_budget = (fraction > 0) & (size <= F.col("room"))
    candidates_df = _extra_copy_candidates(
        ranked_df.filter((fraction > 0) & ~fits_budget)
    )
    selected_df = materialize(
        candidates_df.groupBy("source_no").applyInArrow(_fill_shortfall, "row long")
    )
    has_extra_copy = fits_budget | F.col("closes_gap").isNotNull()
    return ranked_df.join(
        selected_df.withColumn("closes_gap", F.lit(True)), "row", "left"
    ).withColumn("copies", base_copies + has_extra_copy.cast("long"))


def _extra_copy_candidates(unselected_df: DataFrame) -> DataFrame:
    """Return the rows still eligible for an extra copy, with their source's shortfall as ``gap``.

    The shortfall only decreases, so once a row doesn't fit, no later row of the same size will. For
    each size, rows after the first to overflow the shortfall can be pruned, however large the
    source is.
    """
    size, shortfall = F.col("size"), F.col("gap")
    shortfalls_df = unselected_df.groupBy("source_no").agg(F.max("room").alias("gap"))
    joined_df = unselected_df.select("source_no", "turn", "size", "row").join(
        F.broadcast(shortfalls_df), "source_no"
    )
    totals_df = with_running_totals(
        joined_df.filter(size < 2 * shortfall),
        ["turn", "row"],
        {"alike": size},
        ["source_no", "size"],
    )
    return totals_df.filter(F.col("alike") - size <= shortfall).select(
        *joined_df.columns
    )


def _fill_shortfall(candidates: pa.Table) -> pa.Table:
    """Greedily select rows that fit a source's shortfall, in sampling order.

    One additional row may overshoot the target if that reduces the absolute error.
    """
    rows = candidates.sort_by([(name, "ascending") for name in _SAMPLING_ORDER])
    sizes = rows["size"].to_numpy()
    shortfall = rows["gap"][0].as_py()
    is_selected = np.zeros(len(rows), bool)
    for i, size in enumerate(sizes):
        if size <= shortfall:
            shortfall -= size
            is_selected[i] = True
    if len(eligible_indices := np.flatnonzero(~is_selected & (sizes < 2 * shortfall))):
        is_selected[eligible_indices[sizes[eligible_indices].argmin()]] = True
    return rows.select(["row"]).filter(is_selected)
