"""Select the best root-to-leaf paths of reply trees using pointer-doubling self-joins.

Pass `k` links each message to its ancestor `2 ** k` steps up and sums the scores in between. This
scores all paths in a logarithmic number of passes, using fixed-size rows. Only the selected paths
are then expanded into messages, by following the same links from longest to shortest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc

from logweave.llm.tasks import materialize
from logweave.operators.ranking import top_per_group
from logweave.operators.skew import lookup
from logweave.sources.scratch import MaterializedFrame

MESSAGE_KEY = ["conv_id", "message_id"]


def select_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the messages on each tree's best paths, with columns `conv_id`, `branch` (1-based),
    `path_score`, `message_id` and `place` (depth, 0 at the root).

    The input needs `conv_id`, `message_id` (unique per conversation), `parent_id` and `score`.
    A path's score is the mean of its message scores, treating null and NaN as 0. Ties go to the
    longer path, then the smaller leaf id. A message with a null or missing parent is a root.
    Messages in or descending from a cycle have no root and are excluded.
    """
    levels = _traverse_to_roots(messages)
    root_paths = _complete_paths(levels)
    parents = messages.select("conv_id", "parent_id").distinct().toDF(*MESSAGE_KEY)
    leaves = root_paths.join(parents, MESSAGE_KEY, "left_anti").selectExpr(
        "*", "total / length path_score"
    )
    order = [desc("path_score"), desc("length"), "message_id"]
    paths = top_per_group(leaves, ["conv_id"], order, branches, place="branch")
    paths = paths.selectExpr(
        "conv_id", "branch", "path_score", "message_id", "length - 1 AS place"
    )
    for level in reversed(levels[:-1]):
        with_ancestors = lookup(
            paths, _incomplete_paths(level).drop("total"), MESSAGE_KEY, "left"
        )
        stack_expr = (
            "stack(2, message_id, place, above, place - length) AS (message_id, place)"
        )
        paths = with_ancestors.selectExpr(
            "conv_id", "branch", "path_score", stack_expr
        ).filter("place >= 0")
    best_paths = materialize(paths).rows
    for level in levels:
        level.discard()
    return best_paths


def _traverse_to_roots(messages: DataFrame) -> list[MaterializedFrame]:
    """Return one frame per pass, covering the messages that had not yet reached a root.

    Each row spans `length` messages, from its own message toward the root. `total` is the sum of
    their scores and `above` is the next ancestor, if any.
    """

    def materialize_level(df: DataFrame) -> MaterializedFrame:
        return materialize(df, climbing=count("above"))

    score_expr = "nanvl(coalesce(double(score), 0), 0) AS total"
    levels = [
        materialize_level(
            messages.selectExpr(
                *MESSAGE_KEY, "parent_id AS above", "1L AS length", score_expr
            )
        )
    ]
    while num_incomplete := levels[-1].metrics["climbing"]:
        incomplete = _incomplete_paths(levels[-1])
        all_paths = incomplete.union(_complete_paths(levels))
        ancestor_paths = all_paths.toDF(
            "conv_id", "above", "next", "more_length", "more_total"
        )
        level = materialize_level(
            lookup(incomplete, ancestor_paths, ["conv_id", "above"], "left").selectExpr(
                *MESSAGE_KEY,
                "next AS above",
                "length + coalesce(more_length, 0) AS length",
                "total + coalesce(more_total, 0) AS total",
            )
        )
        if level.metrics["climbing"] == num_incomplete:
            level.discard()
            break
        levels.append(level)
    return levels


def _incomplete_paths(level: MaterializedFrame) -> DataFrame:
    return level.rows.filter("above IS NOT NULL")


def _complete_paths(levels: list[MaterializedFrame]) -> DataFrame:
    return reduce(
        DataFrame.union, (level.rows.filter("above IS NULL") for level in levels)
    )
