"""Mix sources to target weights by Pareto order sampling (Rosén, "On sampling with probability proportional to
size", 1997).

A source whose target is 1.3 times its size contributes one full copy of every document. The remaining 0.3 is sampled
with inclusion probability proportional to document size, capped at 1. Documents are ranked by their random odds
divided by their inclusion odds, and a fixed-size sample is taken from the lowest ranks. Running totals are computed
over rank ranges, so a source of any size is distributed across tasks, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.llm.rows import text_or_empty, pack, unpack_rows
from playlens.llm.words import WHITESPACE_CHARS
from playlens.operators.joins import lookup_join
from playlens.operators.numbering import number_rows, running_total
from playlens.sources.scratch import materialize, short_lived

Weights = Mapping[str | None, float] | Sequence[float]

# Sources are encoded as non-null join keys that sort by name, with the null source last.
_NAMED, _UNNAMED = "0", "1"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    fixed: Literal["words", "documents"] = "words",
    seed: int = 0,
    with_text: bool = True,
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, the source's ``target``, and the number of ``copies`` in the mix.

    ``weights`` is either a mapping from ``source`` to weight (default 0) or a sequence cycled over the sources in
    code point order. Null is treated as a separate source and sorts last. ``budget`` times the total word count is
    allocated by weight. Targets are capped at ``max_copies`` times the source size, and the excess is redistributed
    to the other sources by weight.

    ``fixed`` sets the unit of each source's fixed sample size. With "words", the sample is within half a document of
    the target. With "documents", it has the expected document count and meets the target on average.

    Null or blank text has size 0 and is never sampled. Random draws depend only on ``seed`` and ``doc_id`` (or the
    text if the id is null), so reruns are deterministic. Duplicate rows all count and are sampled together.

    If ``with_text`` is false, ``text`` is dropped from the result. The other columns are then materialized with the
    sizes, so the texts are read only once.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or budget < 0 or max_copies < 1:
        raise ValueError(
            "Weights are needed, they and the budget cannot be negative, and max_copies is at least 1"
        )
    text = text_or_empty("text")
    packed = pack(
        docs,
        source=F.coalesce(
            F.concat(F.lit(_NAMED), F.col("source").cast("string")), F.lit(_UNNAMED)
        ),
        size=F.regexp_count(text, F.lit(f"[^{WHITESPACE_CHARS}]+")).cast("bigint"),
        draw=F.xxhash64(
            F.lit(seed), F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64(text))
        ),
    )
    if not with_text:
        packed = materialize(packed.withColumn("row", F.col("row").dropFields("text")))
    with short_lived() as keep:
        draws = materialize(packed.drop("row")) if with_text else packed.drop("row")
        histogram = materialize(draws.groupBy("source", "size").count())
        sources = materialize(
            histogram.groupBy("source").agg(_total_words().alias("source_size"))
        )
        targets = materialize(
            _compute_source_targets(
                _with_source_weights(sources, weights), budget, max_copies
            )
        )
        sampling_params = materialize(
            targets.join(_compute_inclusion_rates(histogram, targets), "source", "left")
        )
        plan = keep(
            sampling_params.join(
                _compute_rank_cutoffs(draws, sampling_params, fixed), "source", "left"
            )
        )
    is_sampled = F.coalesce(_sampling_rank() <= F.col("last_rank"), F.lit(False))
    return unpack_rows(
        lookup_join(packed, plan, "source", "left"),
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=F.when(F.col("size") > 0, F.col("whole_copies") + is_sampled.cast("int"))
        .otherwise(0)
        .cast("int"),
    )


def repeat_copies(mix_plan: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows, numbered from 1 in the ``copy`` column."""
    return mix_plan.withColumn(
        "copy", F.explode(F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies")))
    )


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [
            (_UNNAMED if name is None else _NAMED + name, float(weight))
            for name, weight in weights.items()
        ]
        weights_df = sources.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        return sources.join(weights_df, "source", "left").fillna({"weight": 0.0})
    weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
    numbered = number_rows(sources, ["source"], "number")
    return numbered.select(
        *sources.columns,
        F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def _compute_source_targets(
    sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate the budget by water-filling and return ``(source, source_size, target, whole_copies, remainder)``.

    Each source gets ``min(cap, level * weight)``, so sources reach their caps in order of ``cap / weight``. For any
    source, assuming all earlier ones are capped gives a lower bound on the level, and the largest bound is exact.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = F.col("cap")
    with_caps = sources.withColumn("cap", size * max_copies)
    word_budget = budget * (sources.agg(F.sum(size)).first()[0] or 0)
    totals = running_total(
        with_caps.filter(weight > 0), [], [cap / weight, "source"], "cap", "weight"
    )
    remaining_budget = word_budget - (F.col("running_cap") - cap)
    level = totals.agg(
        F.max(
            remaining_budget
            / (F.col("total_weight") - F.col("running_weight") + weight)
        )
    ).first()[0]
    target = F.least(cap.cast("double"), weight * (level or 0.0))
    whole_copies = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
    remainder = target - whole_copies * size
    return with_caps.select(
        "source",
        size,
        target.alias("target"),
        whole_copies.alias("whole_copies"),
        remainder.alias("remainder"),
    )


def _compute_inclusion_rates(histogram: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``(source, per_word)`` such that probabilities ``min(1, per_word * size)`` yield the remainder on average.

    Uses the same water-filling as the source targets, with the largest documents reaching probability 1 first. A
    source of ``n`` words has at most ``sqrt(2 n)`` distinct document sizes, so its histogram is small.
    """
    size = F.col("size")
    size_window = Window.partitionBy("source").orderBy(size)
    capped_words = F.col("source_size") - _total_words().over(size_window)
    uncapped_sum_squares = (
        F.sum(size.cast("decimal(12, 0)") * size * F.col("count"))
        .over(size_window)
        .cast("double")
    )
    levels = histogram.filter(size > 0).join(targets, "source")
    levels = levels.select(
        "source",
        ((F.col("remainder") - capped_words) / uncapped_sum_squares).alias("level"),
    )
    return levels.groupBy("source").agg(F.max("level").alias("per_word"))


def _compute_rank_cutoffs(
    draws: DataFrame, sampling_params: DataFrame, fixed: str
) -> DataFrame:
    """Return ``(source, last_rank)``, the rank cutoff that brings each sample closest to its fixed size."""
    unit = {"words": F.col("size"), "documents": F.lit(1)}[fixed]
    candidates = lookup_join(
        draws.filter(F.col("size") > 0),
        sampling_params.filter(F.col("remainder") > 0),
        "source",
    )
    # Use decimals so the sum does not depend on aggregation order.
    expected = (_inclusion_probability() * unit).cast("decimal(28, 12)")
    ranked = candidates.groupBy("source", _sampling_rank().alias("rank"))
    ranked = ranked.agg(F.sum(unit).alias("amount"), F.sum(expected).alias("expected"))
    totals = running_total(ranked, ["source"], ["rank"], "amount", "expected")
    sampled = totals.filter(
        F.col("running_amount") - F.col("amount") / 2 <= F.col("total_expected")
    )
    return sampled.groupBy("source").agg(F.max("rank").alias("last_rank"))


def _total_words() -> Column:
    return F.sum(F.col("size") * F.col("count"))


def _inclusion_probability() -> Column:
    return F.least(F.col("per_word") * F.col("size"), F.lit(1.0))


def _sampling_rank() -> Column:
    """Return random odds divided by inclusion odds: 0 if the inclusion probability is 1, and null if it is 0."""
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / 2.0**52
    return F.try_divide(
        uniform * (1 - _inclusion_probability()),
        (1 - uniform) * _inclusion_probability(),
    )
