"""Mix sources to target weights, using water-filling with a cap on epochs."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from logweave.llm.rows import (
    WORD_PATTERN,
    join_to_texts,
    deduplicate_by_id,
    null_to_empty,
    packed,
)
from logweave.llm.tasks import materialize
from logweave.operators.numbering import number_rows
from logweave.operators.skew import lookup

# Split each source's random order into 1,024 slices so that no single task sums a whole source.
_SLICE_BITS = 10

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up each source by name, falling back to `default`."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(default)))


def cyclic_weights(*weights: float) -> WeightFunction:
    """Assign the given weights round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(
            sources, [asc_nulls_last("source")], "place", first=0
        ).rows
        weight = lit([float(weight) for weight in weights])[col("place") % len(weights)]
        return numbered.withColumn("weight", weight).drop("place")

    return assign_weights


def allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's `target`: its share of the budget by `weight`, subject to a cap.

    A source is capped at `max_epochs` times its `source_size`, and the excess is redistributed to
    the others until none exceeds its cap. If all are capped, the targets fall short of the budget.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * level >= cap
        num_capped, capped_total, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * level, cap))
        level = max(level, (budget - (capped_total or 0)) / uncapped_weight)
        prev_num_capped = num_capped


def plan_mix(
    documents: DataFrame,
    weight_fn: WeightFunction,
    budget_ratio: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute copies per document for a mix with `budget_ratio` times the corpus word count.

    Returns one row per document: `doc_id`, `size` in words, `source_size`, the source's `target`,
    the words `taken`, `copies` and `source`. Every document is sampled once per full epoch of its
    source. The fractional epoch samples documents in seeded random order while they fit, then adds
    the one that best closes the remaining gap. The plan is independent of partitioning.

    Null is treated as a regular source, and a null or empty text has size 0. Sources with no words
    are not sampled. Texts are never truncated, IDs are handled as in `deduplicate_by_id`, and other
    columns are ignored.
    """
    random_key = xxhash64(lit(seed), "doc_id")
    doc_sizes = deduplicate_by_id(documents.select("doc_id", "text", "source")).select(
        "doc_id",
        # Wrap the source name in a struct to get a null-safe join key.
        struct(col("source").cast("string").alias("source")).alias("origin"),
        regexp_count(null_to_empty("text"), lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
        random_key.alias("draw"),
        shiftright(random_key, 64 - _SLICE_BITS).alias("slice"),
    )
    doc_sizes = materialize(doc_sizes, words=F.sum("size"))
    source_sizes = doc_sizes.rows.groupBy("origin").agg(
        F.sum("size").alias("source_size")
    )
    weighted_sources = materialize(
        weight_fn(source_sizes.select("*", "origin.source"))
    ).rows
    sources = allocate_budget(
        weighted_sources, budget_ratio * (doc_sizes.metrics["words"] or 0), max_epochs
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - epochs * col("source_size")
    sources = sources.withColumns({"epochs": epochs, "rest": remainder})

    flagged_docs = materialize(_flag_fractional_epoch(doc_sizes.rows, sources)).rows
    sources = sources.join(
        _select_top_up_documents(flagged_docs, sources), "origin", "left"
    )
    has_extra_copy = col("fits") | col("doc_id").eqNullSafe(col("closer"))
    plan = lookup(flagged_docs, materialize(sources).rows, "origin")
    return plan.withColumn(
        "copies", col("epochs") + has_extra_copy.cast("long")
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def _flag_fractional_epoch(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Flag whether each document `fits` in its source's fractional epoch, by cumulative size."""
    slices = doc_sizes.groupBy("origin", "slice").agg(F.sum("size").alias("words"))
    cumulative_words = F.sum("words").over(
        Window.partitionBy("origin").orderBy("slice")
    )
    remaining_budget = when(
        col("rest") > 0, col("rest") - cumulative_words + col("words")
    ).otherwise(-1)
    slices = slices.join(sources, "origin").select(
        "origin", "slice", remaining_budget.alias("room")
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("origin", "slice").orderBy("draw", "doc_id")
    )
    return doc_sizes.join(slices, ["origin", "slice"]).select(
        "doc_id",
        "origin",
        "size",
        "draw",
        (cumulative_size <= col("room")).alias("fits"),
    )


def _select_top_up_documents(flagged_docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Pick the unselected document that brings each source closest to its target, if any helps."""
    used_words = flagged_docs.groupBy("origin").agg(
        expr("sum(if(fits, size, 0)) AS used")
    )
    gaps = used_words.join(sources, "origin").selectExpr("origin", "rest - used AS gap")
    candidates = lookup(
        flagged_docs.filter("NOT fits AND size > 0"), gaps, "origin"
    ).filter("size < 2 * gap")
    best_fit = F.min(struct(expr("abs(size - gap)"), "draw", "doc_id"))
    return candidates.groupBy("origin").agg(best_fit["doc_id"].alias("closer"))


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document, with all its columns, according to its `copies` in the plan."""
    selected = plan.filter("copies > 0").select("doc_id", "copies")
    joined = join_to_texts(
        packed(deduplicate_by_id(documents), "doc_id"), selected, "doc_id"
    )
    return joined.select("row", explode(sequence(lit(1), "copies"))).select("row.*")
