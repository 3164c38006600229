"""Mixing sources to target weights by Efraimidis-Spirakis sampling, in built-in functions only.

A source first gives as many complete epochs as fit its target. For the rest, each document draws an
exponential key divided by its quality, and documents are taken in key order until their words add
up to the remaining budget. That is weighted sampling without replacement.

The outcome for a source is a number of epochs and the key at which its budget runs out. Finding
that key needs only sums over key ranges, so no task sorts a whole source and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burstlens.llm.documents import WORD, broadcast_if_small, text_or_empty
from burstlens.llm.quality import SYMBOL_PATTERN
from burstlens.operators.ordering import number_rows
from burstlens.session import materialize

MIN_QUALITY, MAX_QUALITY = 1e-9, 1e9

# Key ranges per unit of log(key) in each narrowing pass; each keeps one range of the pass before.
_RESOLUTIONS = (2**6, 2**20)


@dataclass(frozen=True)
class Recipe:
    """The mix holds ``share`` times the corpus's words and no source over ``max_epochs`` times.

    ``quality`` is an expression over the documents' columns: twice the value is twice as likely to
    be drawn next. The default marks texts down by their density of markup symbols.
    """

    share: float = 1.0
    max_epochs: int = 3
    quality: Column | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_epochs < 1:
            raise ValueError("a mix needs a share of 0 or more and at least one epoch")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Deal the weights of ``cycle`` to the sources in code-point order, the null source last."""
    sources = docs.select("source").distinct()
    ranked = number_rows(sources, [F.col("source").asc_nulls_last()], "place").rows
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return ranked.select("source", weights[F.col("place") % len(cycle)].alias("weight"))


def draw_mix(
    docs: DataFrame, weights: DataFrame, recipe: Recipe = Recipe()
) -> DataFrame:
    """For every row: its ``size`` in words, its ``copies`` in the mix and the words ``taken``.

    ``weights`` has a ``source`` and a ``weight``; a source without a positive one gives nothing.
    ``target`` is the source's share of the mix by weight. What exceeds ``max_epochs`` times its
    ``source_size`` is shared among the others. A source misses its target by at most half of the
    last document drawn, and the same rows and seed give the same mix however they are stored.

    Null is a source like any other. A null or empty text has size 0 and no copies, and a null id
    stays null. A quality that is null, NaN or not positive is the lowest. Repeated rows each count
    and, having the same key, are drawn together.
    """
    drawn = materialize(_assign_sampling_keys(docs, recipe))
    joined, plan = _join_sampling_plan(
        drawn, _build_sampling_plan(drawn, weights, recipe)
    )
    copies = _num_copies(plan, F.col("key"), F.col("size") > 0)
    return joined.select(
        "doc_id",
        "size",
        plan["source_size"].alias("source_size"),
        plan["target"].alias("target"),
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, recipe: Recipe = Recipe()
) -> DataFrame:
    """The mix itself: each row, with all its columns, as many times as :func:`draw_mix` says."""
    plans = _build_sampling_plan(
        materialize(_assign_sampling_keys(docs, recipe)), weights, recipe
    )
    keyed = docs.select(
        F.struct("*").alias("row"),
        "source",
        _sampling_key(recipe).alias("key"),
        text_or_empty().rlike(WORD).alias("has_words"),
    )
    joined, plan = _join_sampling_plan(keyed, plans)
    copies = _num_copies(plan, F.col("key"), F.col("has_words")).cast("int")
    return joined.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select(
        "row.*"
    )


def _assign_sampling_keys(docs: DataFrame, recipe: Recipe) -> DataFrame:
    size = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")
    return docs.select(
        "doc_id", "source", size.alias("size"), _sampling_key(recipe).alias("key")
    )


def _sampling_key(recipe: Recipe) -> Column:
    """An exponential variate with the quality as its rate, fixed by the seed and the document."""
    text, quality = text_or_empty(), recipe.quality
    if quality is None:
        quality = 1 / (
            1
            + 50.0
            * F.regexp_count(text, F.lit(SYMBOL_PATTERN))
            / (F.octet_length(text) + 1)
        )
    quality = F.greatest(
        F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(MIN_QUALITY)
    )
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(recipe.seed), "doc_id", text), 12)
    return -F.log((bits + 0.5) / 2.0**52) / F.least(quality, F.lit(MAX_QUALITY))


def _num_copies(plan: Column, key: Column, has_words: Column) -> Column:
    extra = (key < plan["last_key"]) | ((key == plan["last_key"]) & plan["takes_last"])
    return F.when(has_words, plan["epochs"] + extra.cast("long")).otherwise(0)


def _join_sampling_plan(rows: DataFrame, plans: DataFrame) -> tuple[DataFrame, Column]:
    plan = F.col("plan")
    return rows.join(plans, F.col("source").eqNullSafe(plan["source"])), plan


def _build_sampling_plan(
    drawn: DataFrame, weights: DataFrame, recipe: Recipe
) -> DataFrame:
    """One ``plan`` per source, ready to join: its target, epochs and the last key to consider."""
    sources = _compute_source_targets(drawn, weights, recipe)
    count = sources.count()
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    budget = F.greatest(F.col("target") - epochs * F.col("source_size"), F.lit(0.0))
    plan = F.struct("source", "source_size", "target", epochs.alias("epochs"))
    plans = sources.select(
        plan.alias("plan"), budget.alias("budget"), F.lit(0).alias("range")
    )

    key_ranges = [F.floor(F.log("key") * resolution) for resolution in _RESOLUTIONS]
    for outer, inner in zip([F.lit(0), *key_ranges], [*key_ranges, F.col("key")]):
        inside = _join_sampling_plan(drawn, broadcast_if_small(plans, count))[0].filter(
            outer == F.col("range")
        )
        plans = _find_budget_cutoff(inside, inner)

    plan = F.col("plan").withField("last_key", F.col("range"))
    plan = plan.withField("takes_last", 2 * F.col("budget") > F.col("words"))
    return broadcast_if_small(materialize(plans.select(plan.alias("plan"))), count)


def _find_budget_cutoff(rows: DataFrame, key_range: Column) -> DataFrame:
    """Prefix-sum each source's key ranges, and keep the last that starts within its budget."""
    ranges = rows.groupBy("plan", "budget", key_range.alias("range"))
    sums = ranges.agg(F.sum("size").alias("words"))
    by_key = Window.partitionBy("plan.source").orderBy("range")
    left = F.col("budget") - (F.sum("words").over(by_key) - F.col("words"))
    is_last = F.lead("range").over(by_key).isNull()
    return (
        sums.select(
            "plan", "range", "words", left.alias("budget"), is_last.alias("is_last")
        )
        .filter("budget >= 0 AND (budget < words OR is_last)")
        .drop("is_last")
    )


def _compute_source_targets(
    drawn: DataFrame, weights: DataFrame, recipe: Recipe
) -> DataFrame:
    """Raise the words per unit of weight until no further source reaches its limit."""
    sizes = drawn.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = weights.groupBy(F.col("source").alias("named")).agg(
        F.max("weight").alias("weight")
    )
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    sources = materialize(
        sizes.join(given, F.col("source").eqNullSafe(F.col("named")), "left").select(
            "source", "source_size", weight.alias("weight")
        )
    )
    limit = (F.col("source_size") * recipe.max_epochs).cast("double")
    rate, limited = 0.0, -1
    while True:
        full = F.col("weight") * rate > limit
        now_limited, open_words, open_weight = sources.agg(
            F.count_if(full),
            F.sum("source_size") * float(recipe.share)
            - F.sum(F.when(full, limit).otherwise(0)),
            F.sum(F.when(~full, F.col("weight"))),
        ).first()
        if now_limited == limited or not open_weight:
            return sources.withColumn("target", F.least(F.col("weight") * rate, limit))
        rate = max(rate, open_words / open_weight)
        limited = now_limited
