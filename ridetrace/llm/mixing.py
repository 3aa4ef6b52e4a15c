"""Mixes sources to target weights by systematic sampling, using only DataFrame functions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetrace.llm.frames import (
    join_document_results,
    salted_join,
    stored,
    stores_only_its_result,
    unpack_row,
    with_running_total,
)
from ridetrace.llm.words import WORD_PATTERN

# Takes a DataFrame with one row per ``source`` and adds a ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]

# Sum expected copy counts as decimals so that totals don't depend on partitioning.
_DECIMAL_TYPE = "decimal(20, 12)"


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Weight sources by name. The ``None`` key applies to documents with a null source."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("Weights can't be negative")
    weights_by_name = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = F.create_map(
            *(F.lit(item) for pair in weights_by_name.items() for item in pair)
        )
        mapped_weight = F.try_element_at(
            weight_map.cast("map<string, double>"), F.col("source")
        )
        null_weight = F.when(
            F.col("source").isNull(), float(weights.get(None, default))
        )
        return sources.withColumn(
            "weight", F.coalesce(null_weight, mapped_weight, F.lit(float(default)))
        )

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        rank_input = sources.withColumns(
            {"unnamed": F.col("source").isNull(), "one": F.lit(1)}
        )
        ranked = with_running_total(
            rank_input, "one", [], ["unnamed", "source"], "source-order"
        )
        cycle_index = ((F.col("running_total") - 1) % len(cycle)).cast("int")
        weight = F.lit([float(weight) for weight in cycle])[cycle_index]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_repeats: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Return the sampling plan for each row: ``doc_id``, ``source``, ``size`` in words, the
    source's ``source_size`` and ``target`` in words, and the number of ``copies`` to emit.

    ``budget`` times the total word count is allocated to the sources by weight. Each target is
    capped at ``max_repeats`` times the source size, and the excess is redistributed until no target
    exceeds its cap. A document's expected copy count is its source's target / size. The cumulative
    sum of these counts within a source is shifted by one random offset, and each document gets one
    copy per integer in its interval, which is its expected count rounded up or down. Documents are
    sorted by size, so a source deviates from its target by less than its largest document. The
    result is deterministic for a given ``seed``.

    A null source is treated as a separate source. A text with no words has size 0 and is sampled
    normally, but a source with no words or zero weight gets no copies. Size ties are broken by
    hash. Duplicate rows all count toward the totals and are sampled together as one document.
    """
    copy_counts = _draws(docs, weighting, budget, max_repeats, seed)
    exploded = copy_counts.withColumn("repeat", F.explode(F.sequence(F.lit(1), "rows")))
    return exploded.select(
        "doc.doc_id", "doc.source", "size", "source_size", "target", "copies"
    )


def mix(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_repeats: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of ``docs`` according to ``plan_mix``, adding a 1-based ``copy`` column.

    Text is never shuffled, regardless of corpus size. ``docs`` is scanned twice.
    """
    copy_counts = _draws(docs, weighting, budget, max_repeats, seed).select(
        "doc", "copies"
    )
    sampled = join_document_results(docs, copy_counts, _sampling_key()).filter(
        "copies > 0"
    )
    copies = sampled.select(
        "row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    )
    return unpack_row(copies, copy=F.col("copy"))


def _sampling_key() -> Column:
    return F.struct("doc_id", "source", F.hash("text").alias("version"))


@stores_only_its_result
def _draws(
    docs: DataFrame, weighting: Weighting, budget: float, max_repeats: float, seed: int
) -> DataFrame:
    if budget < 0 or max_repeats <= 0:
        raise ValueError("budget can't be negative, and max_repeats must be positive")
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    doc_sizes = docs.select(_sampling_key().alias("doc"), word_count.alias("size"))
    doc_sizes = stored(
        doc_sizes.groupBy("doc", "size").agg(F.count("*").alias("rows")), "sizes"
    )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col("doc.source").alias("source"))
    doc_sizes = doc_sizes.withColumns(
        {"origin": source_key, "words": F.col("size") * F.col("rows")}
    )

    sources = doc_sizes.groupBy("origin.source").agg(
        F.sum("words").alias("source_size")
    )
    targets = _allocate_source_targets(
        stored(weighting(sources), "sources"), budget, max_repeats
    )
    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(10**9)) / 10**9
    targets = targets.select(
        F.struct("source").alias("origin"),
        "source_size",
        "target",
        sampling_rate.cast(_DECIMAL_TYPE).alias("expected"),
        offset.cast(_DECIMAL_TYPE).alias("offset"),
    )

    joined = salted_join(doc_sizes, targets, "origin", spread_by="doc")
    joined = joined.withColumn("luck", F.xxhash64(F.lit(seed), "doc"))
    cumulative = with_running_total(
        joined, "expected", ["origin"], ["words", "luck", "doc"], "draws"
    )
    interval_end = F.col("running_total").cast("decimal(32, 12)") + F.col("offset")
    copy_count = F.floor(interval_end) - F.floor(interval_end - F.col("expected"))
    copies = copy_count.cast("int").alias("copies")
    return cumulative.select("doc", "rows", "size", "source_size", "target", copies)


def _allocate_source_targets(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Allocate the word budget by water-filling, redistributing any excess to uncapped sources."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_repeats)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= cap)
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, weight.cast("decimal(28, 15)"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = max(
            words_per_weight,
            (budget * total_words - max_repeats * capped_words)
            / float(uncapped_weight),
        )
        prev_num_capped = num_capped
