"""Tests for chat formatting and reply path selection. All chat turns are synthetic."""

import random
from itertools import product

from pyspark.sql.functions import col

from logweave.llm.chat import ChatTemplate, format_reply_chains, format_reply_trees
from logweave.llm.reply_trees import select_best_paths
from tests.llm.corpora import LONG_TEXT, with_conflicting_columns
from tests.support import (
    make_df,
    get_physical_plan,
    count_operator_output_rows,
    collect_sorted,
)

LINKS_SCHEMA = "conv_id long, message_id long, parent_id long, score double"
MESSAGES_SCHEMA = f"{LINKS_SCHEMA}, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_formatted(formatted_df):
    template = ChatTemplate()
    text = col("formatted")
    turns = template.read_turns(text)
    masked = template.read_masked(text, col("loss_spans"))
    return [
        (conv_id, list(map(tuple, turns)), masked)
        for conv_id, turns, masked in collect_sorted(
            formatted_df.select("conv_id", turns, masked)
        )
    ]


def test_best_paths_match_brute_force(spark):
    rng, rows, expected = random.Random(0), [], []
    for conv_id, (size, lookback) in enumerate(
        [(1, 1), (9, 1), (40, 2), (40, 40), (25, 5)]
    ):
        ids, paths = rng.sample(range(100), size), {}
        for index, node in enumerate(ids):
            parent = (
                rng.choice(ids[max(0, index - lookback) : index]) if index else None
            )
            paths[node] = [*paths.get(parent, []), (node, rng.randrange(3))]
            rows.append((conv_id, node, parent, float(paths[node][-1][1])))
        leaves = set(ids) - {row[2] for row in rows if row[0] == conv_id}
        means = {
            leaf: sum(score for _, score in paths[leaf]) / len(paths[leaf])
            for leaf in leaves
        }
        ranked = sorted(
            leaves, key=lambda leaf: (-means[leaf], -len(paths[leaf]), leaf)
        )
        expected += [
            (conv_id, branch, means[leaf], node, depth)
            for branch, leaf in enumerate(ranked[:3], 1)
            for depth, (node, _) in enumerate(paths[leaf])
        ]
    assert collect_sorted(
        select_best_paths(make_df(spark, LINKS_SCHEMA, *rows), branches=3)
    ) == sorted(expected)


def test_formats_highest_scoring_reply_with_loss_mask(spark):
    messages_df = make_df(
        spark,
        MESSAGES_SCHEMA,
        (1, 1, None, 0.0, "user", "é🙂?"),
        (1, 2, 1, 1.0, "assistant", "no"),
        (1, 3, 1, 5.0, "assistant", "a</s>"),
    )
    text = "<s>user<|says|>é🙂?</s><s>assistant<|says|>a&#60;/s></s>"
    assert collect_sorted(format_reply_trees(messages_df)) == [
        (1, 1, 2.5, text, [(text.index("a&#"), 9)])
    ]


def test_special_tokens_are_escaped_and_round_trip(spark):
    fragments = [
        "<s>",
        "</s>",
        "<|says|>",
        "[INST]",
        "<</SYS>>",
        "<",
        "/s>",
        "&",
        "&#60;",
        "#38;",
        "",
    ]
    texts = [*map("".join, product(fragments, repeat=2)), "\ufeff🙂"]
    turns = [turn for text in texts for turn in ((text, text), ("assistant", text))]
    rows = [(index // 4, index, *turn) for index, turn in enumerate(turns)]
    formatted_df = format_reply_chains(make_df(spark, TURNS_SCHEMA, *rows)).cache()
    _, parsed_turns, masked = zip(*collect_formatted(formatted_df))
    assert (sum(parsed_turns, []), sum(masked, [])) == (turns, texts)
    assert not any(
        "[INST]" in text for (text,) in collect_sorted(formatted_df, "formatted")
    )


def test_handles_edge_case_turns(spark):
    rows = [
        (1, None, "user", "last"),
        *[(1, 5, "assistant", None)] * 2,
        (1, -2, None, LONG_TEXT),
    ]
    turns_df = with_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, *rows, (None, 0, "user", "lost"))
    )
    assert collect_formatted(format_reply_chains(turns_df)) == [
        (
            1,
            [("", LONG_TEXT), ("assistant", ""), ("assistant", ""), ("user", "last")],
            ["", ""],
        )
    ]


def test_orphans_become_roots_and_cycles_are_dropped(spark):
    links = [(1, 2, 99, None), (1, 3, 2, 1.0), (1, 3, 2, 4.0), (1, None, 3, 9.0)]
    cycles = [(2, 1, 2, 0.0), (2, 2, 1, 0.0), (2, 3, 2, 0.0), (3, 1, 1, float("nan"))]
    messages_df = make_df(
        spark,
        MESSAGES_SCHEMA,
        *[(*link, "user", str(link[3])) for link in links + cycles],
    )
    formatted_df = format_reply_trees(with_conflicting_columns(messages_df), branches=5)
    assert collect_formatted(formatted_df) == [
        (1, [("user", "None"), ("user", "4.0")], [])
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_reply_chains(make_df(spark, TURNS_SCHEMA)).collect() == []
    assert format_reply_trees(make_df(spark, MESSAGES_SCHEMA)).collect() == []


def test_texts_are_shuffled_once(spark):
    chain_df = format_reply_chains(
        make_df(spark, TURNS_SCHEMA, (1, 0, "user", "a"), (1, 1, "assistant", "b"))
    )
    replies = [(1, n, 1, 1.0 / n, "assistant", f"{n}") for n in (2, 3)]
    tree_df = format_reply_trees(
        make_df(spark, MESSAGES_SCHEMA, (1, 1, None, 0.0, "user", "a"), *replies), 2
    )
    assert [get_physical_plan(df).count("Exchange") for df in (chain_df, tree_df)] == [
        1,
        1,
    ]
    assert collect_formatted(tree_df) == [
        (1, [("user", "a"), ("assistant", n)], [n]) for n in "23"
    ]


def test_large_tree_is_pruned_to_selected_path_before_grouping(spark, every_key_is_hot):
    replies = [(1, n, 0, float(n), "assistant", f"{n}") for n in range(1, 300)]
    roots = [(conv_id, 0, None, 0.0, "user", "a") for conv_id in (1, 2)]
    formatted_df = format_reply_trees(make_df(spark, MESSAGES_SCHEMA, *roots, *replies))
    assert count_operator_output_rows(formatted_df, "Join") == 2
    assert collect_formatted(formatted_df) == [
        (1, [("user", "a"), ("assistant", "299")], ["299"]),
        (2, [("user", "a")], []),
    ]
