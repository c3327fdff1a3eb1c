"""Small test corpora and reference implementations of the algorithms. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

LONG_TEXT = " ".join(f"long{i}" for i in range(120_000))
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "key",
    "size",
    "count",
    "group",
    "class",
    "numbers",
    "copies",
    "`a.b`",
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of the texts, with ids starting at 0."""
    return make_df(spark, "doc_id long, text string", *enumerate(texts)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with null, empty and long texts, duplicate rows and ids, and a null id."""
    rows = [
        (-(2**63), None, None),
        (1, "", "web"),
        (2, " \t\n", "web"),
        (3, LONG_TEXT, "books"),
        (2**63 - 1, LONG_TEXT, None),
        *[(5, "twice é🙂", "web")] * 2,
        (6, "earlier", "web"),
        (6, "later", "web"),
        (None, "nameless", "web"),
    ]
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string, source string", *rows)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, length: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    result = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(result))
        num_removed, num_added = rng.choice([(1, 1), (1, 1), (0, 1), (1, 0)])
        result[index : index + num_removed] = random_words(rng, num_added)
    return result


def replace_words(
    rng: random.Random, words: Sequence[str], num_replacements: int
) -> list[str]:
    """Return a copy of `words` with exactly `num_replacements` of them replaced by new words."""
    indices = set(rng.sample(range(len(words)), num_replacements))
    return [
        f"x{rng.randrange(10**6)}" if i in indices else word
        for i, word in enumerate(words)
    ]


def edit_distance(first: Sequence, second: Sequence) -> int:
    prev_row = list(range(len(second) + 1))
    for i, left in enumerate(first, 1):
        curr_row = [i]
        for j, right in enumerate(second):
            curr_row.append(
                min(
                    prev_row[j] + (left != right), prev_row[j + 1] + 1, curr_row[-1] + 1
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def is_near_duplicate(first: Sequence, second: Sequence) -> bool:
    max_length = max(len(first), len(second))
    return (
        5 * len(set(first) - set(second))
        <= max_length
        >= 5 * edit_distance(first, second)
    )


def brute_force_components(
    items: Sequence[Hashable], has_edge: Callable[..., bool]
) -> dict:
    """Map each item to the first item of its connected component by comparing all pairs."""
    labels = {item: index for index, item in enumerate(items)}
    for left, right in combinations(items, 2):
        low, high = sorted((labels[left], labels[right]))
        if low != high and has_edge(left, right):
            labels = {
                item: low if label == high else label for item, label in labels.items()
            }
    return {item: items[label] for item, label in labels.items()}
