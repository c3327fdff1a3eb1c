"""Classify text with a multinomial naive Bayes model stored as an inverted index."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    log1p,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    when,
)
from pyspark.sql.types import LongType, StructType

from logweave.functions.sql_text import fingerprint, quoted
from logweave.operators.ranking import top_per_group
from logweave.operators.skew import lookup
from logweave.operators.tiles import make_best_label_kernel
from logweave.sources.scratch import MaterializedFrame, save

# Number of top labels per word to score first. Affects performance only, not the result.
_LEADING_LABELS = 20
# Approximate number of words a task holds at once for each side (texts and labels).
_WORDS_PER_BLOCK = 1 << 21
# Weight of a label's word frequencies relative to the corpus frequencies.
_OWN_WEIGHT = 0.25
# Han script has no spaces, so each of its characters is a token.
_WORD = r"\p{IsHan}|[\p{L}\p{M}\p{N}&&[^\p{IsHan}]]+"


def words(text: Column | str) -> Column:
    """Tokenize the full text into lowercase words, keeping duplicates."""
    return regexp_extract_all(lower(text), lit(_WORD), 0)


@dataclass(frozen=True)
class TextClassifier:
    """A `weight` per (`word`, `label`), plus a fallback label for texts with no known words."""

    evidence: DataFrame
    fallback: str | None

    def predict(self, rows: DataFrame, text: str, label: str) -> DataFrame:
        """Add predictions in column `label`. Duplicate texts are scored once and share a label."""
        keyed = rows.withColumn("_text", expr(fingerprint(quoted(text))))
        unique_texts = keyed.select("_text", text).dropDuplicates(["_text"])
        tokens = unique_texts.select("_text", explode(words(text)).alias("word"))
        tokens = save(tokens.groupBy("_text", "word").count())
        resolved = save(self._clear_winners(tokens))
        rest = self._winners(tokens.rows.join(resolved.rows, "_text", "left_anti"))
        tokens.discard()
        labelled = lookup(
            keyed, resolved.rows.union(rest).toDF("_text", label), "_text", "left"
        )
        return labelled.select(
            *rows.columns, coalesce(label, lit(self.fallback)).alias(label)
        )

    def _clear_winners(self, word_counts: MaterializedFrame) -> DataFrame:
        """Classify texts whose best label is provable without scoring all labels of common words.

        A word's `ceiling` is an upper bound on its weight for any label outside its top labels. A
        label's score is therefore at most the sum of the ceilings plus its `lead` over them. The
        label with the largest lead is accepted if its exact score exceeds every other label's bound.
        """
        order = [desc("weight"), "label"]
        ranked = top_per_group(
            self.evidence, ["word"], order, _LEADING_LABELS + 1, "place"
        )
        bound = F.max(when(col("place") > _LEADING_LABELS, col("weight")).otherwise(0))
        top_labels = collect_list(struct("label", "weight")).alias("leaders")
        pruned_index = save(
            ranked.groupBy("word").agg(bound.alias("ceiling"), top_labels)
        ).rows
        matched = lookup(word_counts.rows, pruned_index, "word")
        # Repartition by text before exploding the labels, so the exploded rows are never shuffled.
        num_partitions = max(
            _default_parallelism(matched),
            _num_blocks(word_counts.count * _LEADING_LABELS),
        )
        leads = matched.repartition(num_partitions, "_text").select(
            "*", inline("leaders")
        )
        leads = leads.groupBy("_text", "label")
        leads = leads.agg(expr("sum(count * (weight - ceiling)) AS lead"))
        top_two = top_per_group(leads, ["_text"], [desc("lead"), "label"], 2, "place")
        candidates = top_two.groupBy("_text").agg(
            expr("min_by(label, place) AS label"),
            expr("max(IF(place = 2, lead, 0)) AS rival"),
        )
        exact = lookup(
            matched.join(candidates, "_text"), self.evidence, ["word", "label"], "left"
        )
        margins = exact.groupBy("_text", "label", "rival").agg(
            expr("sum(count * (coalesce(weight, 0) - ceiling)) AS margin")
        )
        return margins.filter("margin > rival").select("_text", "label")

    def _winners(self, word_counts: DataFrame) -> DataFrame:
        """Return the best label for each text by scoring against the full index.

        Common words make this close to a cross join of texts and labels. Each pair of text and
        label blocks is therefore scored within one task, which emits only the best label per text.
        """
        texts = _build_word_lists(
            word_counts.selectExpr("_text AS asker", "word", "count AS weight"), "asker"
        )
        vocabulary = texts.rows.select(explode("words.word").alias("word")).distinct()
        labels = _build_word_lists(
            lookup(self.evidence, vocabulary, "word", "left_semi"), "label"
        )
        label_blocks = _num_blocks(labels.metrics["words"])
        text_blocks = max(
            _num_blocks(texts.metrics["words"]),
            _default_parallelism(word_counts) // label_blocks,
        )

        def group_by_tile(
            side: MaterializedFrame, row: Column, column: Column
        ) -> GroupedData:
            replicated = side.rows.select("*", row.alias("row"), column.alias("column"))
            tile = (col("row") * label_blocks + col("column")).alias("tile")
            partitioned = replicated.select(*side.rows.columns, tile).repartitionById(
                text_blocks * label_blocks, "tile"
            )
            return partitioned.groupBy("tile")

        text_tiles = group_by_tile(
            texts, _block_id("asker", text_blocks), _explode_block_ids(label_blocks)
        )
        label_tiles = group_by_tile(
            labels, _explode_block_ids(text_blocks), _block_id("label", label_blocks)
        )
        schema = StructType([texts.rows.schema["asker"], labels.rows.schema["label"]])
        schema = schema.add("score", LongType()).toNullable()
        scores = text_tiles.cogroup(label_tiles).applyInArrow(
            make_best_label_kernel(), schema
        )
        best = save(
            top_per_group(scores, ["asker"], [desc("score"), "label"]).drop("score")
        )
        texts.discard()
        labels.discard()
        return best.rows


def _build_word_lists(weights: DataFrame, owner: str) -> MaterializedFrame:
    lists = weights.groupBy(owner).agg(
        collect_list(struct("word", "weight")).alias("words")
    )
    return save(lists, words=F.sum(size("words")))


def _default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def _num_blocks(words: int | None) -> int:
    return math.ceil((words or 1) / _WORDS_PER_BLOCK)


def _block_id(owner: str, num_blocks: int) -> Column:
    return pmod(F.hash(owner), lit(num_blocks))


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def fit_text_classifier(train_df: DataFrame, text: str, label: str) -> TextClassifier:
    """Fit a classifier on labelled texts.

    Word frequencies are smoothed with the corpus frequencies (Jelinek-Mercer), so a word never
    seen with a label contributes exactly 0 and needs no index entry. Weights are integers, so
    their sums do not depend on aggregation order.
    """
    labelled = train_df.select(col(label).alias("label"), col(text).alias("text"))
    majority_class = (
        labelled.groupBy("label").count().orderBy(desc("count"), "label").first()
    )
    tokens = labelled.select("label", explode(words("text")).alias("word"))
    word_counts = save(tokens.groupBy("word", "label").count(), total=F.sum("count"))
    word_totals = word_counts.rows.groupBy("word").agg(expr("sum(count) AS of_word"))
    label_totals = word_counts.rows.groupBy("label").agg(expr("sum(count) AS of_label"))
    lift = (
        expr("count / of_word") * (word_counts.metrics["total"] or 0) / col("of_label")
    )
    weight = floor(log1p(_OWN_WEIGHT * lift) * 1e6).alias("weight")
    with_totals = lookup(
        lookup(word_counts.rows, word_totals, "word"), label_totals, "label"
    )
    inverted_index = save(with_totals.select("word", "label", weight)).rows
    return TextClassifier(inverted_index, majority_class and majority_class["label"])
