"""Format conversations as training text, with a loss mask over the assistant's messages."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_agg,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    decode,
    desc,
    encode,
    inline,
    lag,
    length,
    lit,
    replace,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
)

from logweave.llm.reply_trees import MESSAGE_KEY, select_best_paths
from logweave.llm.rows import evaluate_once, null_to_empty
from logweave.operators.ranking import top_per_group
from logweave.operators.skew import find_hot_keys, lookup

_LAST_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `opening`, role, `separator`, text and `closing`.

    Within roles and texts, these three delimiters, the `reserved` control strings and `&` are
    escaped by replacing their first character with a numeric entity. This prevents content from
    being parsed as a delimiter and is reversible. Control strings must not contain `&`, `#` or `;`.
    """

    opening: str = "<s>"
    separator: str = "<|says|>"
    closing: str = "</s>"
    reserved: Sequence[str] = ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    trained_roles: Sequence[str] = ("assistant",)

    def _escapes(self) -> list[tuple[Column, Column]]:
        control_strings = (
            "&",
            self.opening,
            self.separator,
            self.closing,
            *self.reserved,
        )
        return [
            (lit(raw), lit(f"&#{ord(raw[0])};{raw[1:]}")) for raw in control_strings
        ]

    def escape(self, text: Column) -> Column:
        for raw, escaped in self._escapes():
            text = replace(text, raw, escaped)
        return text

    def unescape(self, text: Column) -> Column:
        for raw, escaped in reversed(self._escapes()):
            text = replace(text, escaped, raw)
        return text

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (`role`, `text`) structs."""

        def parse_turn(turn: Column) -> Column:
            header, text = (
                split_part(turn, lit(self.separator), lit(n)) for n in (1, 2)
            )
            role = substr(header, lit(len(self.opening) + 1))
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.closing)), ""), parse_turn
        )

    def read_masked(self, formatted: Column, spans: Column) -> Column:
        """Return an array with the unescaped text of each loss mask span."""

        def extract_span(encoded: Column, span: Column) -> Column:
            # Include the preceding code point, since decoding would drop a leading byte order mark.
            span_bytes = substr(encoded, 4 * span.start - 3, 4 * span.length + 4)
            return self.unescape(substr(decode(span_bytes, "UTF-32"), lit(2)))

        # UTF-32 uses four bytes per code point, so a span can be located without scanning the prefix.
        return evaluate_once(
            encode(formatted, "UTF-32"),
            lambda encoded: transform(spans, lambda span: extract_span(encoded, span)),
        )


def format_reply_trees(
    messages: DataFrame, branches: int = 1, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format the top `branches` paths of each reply tree, one conversation per path.

    The input has `conv_id`, `message_id`, `parent_id`, `score`, `role` and `text`. Paths are ranked
    by `select_best_paths`. The output has `conv_id`, `branch`, `path_score`, `formatted` and
    `loss_spans`: the zero-based `start` and `length`, in code points, of each trained role's text.

    Null roles and texts are treated as empty. Messages with a null `conv_id` or `message_id` are
    dropped, and the rest are deduplicated on that key, keeping the highest score. Other columns are
    ignored, and empty input yields empty output. Trees can be any size, but the text of each
    selected path must fit in a single row.
    """
    valid_df = messages.select(
        *MESSAGE_KEY, "parent_id", "score", *_content_columns()
    ).dropna(subset=MESSAGE_KEY)
    dedup_order = [desc("score"), "parent_id"]
    paths = select_best_paths(
        top_per_group(valid_df.drop("role", "text"), MESSAGE_KEY, dedup_order), branches
    )
    positioned_df = _with_path_positions(_prune_large_trees(valid_df, paths), paths)
    return _render_conversations(
        top_per_group(positioned_df, MESSAGE_KEY, [*dedup_order, "role", "text"]),
        template,
    )


def format_reply_chains(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format linear conversations (`conv_id`, `turn`, `role`, `text`) like `format_reply_trees`.

    Each turn's parent is the previous turn. Null turns sort last, ties are ordered by role and
    text, and duplicate rows are preserved. Rows with a null `conv_id` are dropped.
    """
    message_id = coalesce(col("turn").cast("long"), lit(_LAST_TURN)).alias("message_id")
    valid_df = turns.select("conv_id", message_id, *_content_columns()).dropna(
        subset=MESSAGE_KEY
    )
    previous_id = lag("message_id").over(
        Window.partitionBy("conv_id").orderBy("message_id")
    )
    edges = valid_df.select(
        *MESSAGE_KEY, previous_id.alias("parent_id"), lit(0.0).alias("score")
    )
    paths = select_best_paths(edges.filter("parent_id IS DISTINCT FROM message_id"))
    return _render_conversations(_with_path_positions(valid_df, paths), template)


def _content_columns() -> list[Column]:
    return [col(name).cast("string") for name in ("role", "text")]


def _prune_large_trees(messages: DataFrame, paths: DataFrame) -> DataFrame:
    """For trees too large for one task, keep only the messages on a selected path."""
    hot_keys = find_hot_keys(messages, "conv_id")
    if not hot_keys:
        return messages
    is_large = hot_keys.pieces("conv_id") > 1
    on_path_df = lookup(
        messages.filter(is_large), paths.select(*MESSAGE_KEY), MESSAGE_KEY, "left_semi"
    )
    return messages.filter(~is_large).union(on_path_df)


def _with_path_positions(messages: DataFrame, paths: DataFrame) -> DataFrame:
    """Add each message's path positions as `places`, and repartition by conversation.

    A join would partition the texts by message key, and formatting would shuffle them again. Using
    a union and a window instead means the texts are shuffled only once.
    """
    positions_df = paths.select(
        *MESSAGE_KEY, struct("branch", "path_score", "place").alias("mark")
    )
    combined_df = messages.unionByName(
        positions_df, allowMissingColumns=True
    ).repartition("conv_id")
    positions = array_agg("mark").over(Window.partitionBy(*MESSAGE_KEY))
    return (
        combined_df.withColumn("places", positions).filter("mark IS NULL").drop("mark")
    )


def _render_conversations(
    positioned_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    group_cols = ["conv_id", "branch", "path_score"]
    body = template.escape(null_to_empty("text")).alias("body")
    turns = positioned_df.select("conv_id", inline("places"), "role", "text", body)
    header = (
        lit(template.opening),
        template.escape(null_to_empty("role")),
        lit(template.separator),
    )
    turns = turns.withColumn("turn", concat(*header, "body", lit(template.closing)))

    sort_cols = map(asc_nulls_last, ("place", "role", "text"))
    branch_window = Window.partitionBy("conv_id", "branch").orderBy(*sort_cols)
    end = F.sum(length("turn")).over(
        branch_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    turns = turns.withColumn("size", length("body").cast("long")).withColumn("end", end)
    start = col("end") - len(template.closing) - col("size")
    span = struct(start.alias("start"), col("size").alias("length"))
    is_trained_role = col("role").isin(*template.trained_roles)
    sorted_turns = sort_array(array_agg(struct("end", "turn")))["turn"]
    return turns.groupBy(*group_cols).agg(
        array_join(sorted_turns, "").alias("formatted"),
        sort_array(array_agg(when(is_trained_role, span))).alias("loss_spans"),
    )
