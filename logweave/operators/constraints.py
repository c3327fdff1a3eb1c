"""Find constraint violations. Checks only report them; `require_no_violations` enforces a check."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, isnull, lit, when

from logweave.operators.shaping import drop_null_rows

_MAX_ERROR_EXAMPLES = 3


class ConstraintError(ValueError):
    """Raised when rows violate an enforced constraint."""


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate non-null keys with their `row_count` and any extra aggregates."""
    groups = drop_null_rows(df, keys).groupBy(*keys)
    return groups.agg(expr("count(*) AS row_count"), *extra_aggs).filter(
        "row_count > 1"
    )


def find_missing_parent_keys(
    children: DataFrame, parents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct non-null foreign keys in `children` that have no match in `parents`.

    Both sides are pre-aggregated by key before the single shuffle, so hot keys cause no skew.
    """
    child_keys = drop_null_rows(children, keys).select(
        *keys, lit(False).alias("_known")
    )
    all_keys = child_keys.union(parents.select(*keys, lit(True)))
    flagged_keys = all_keys.groupBy(*keys).agg(F.max("_known").alias("_known"))
    return flagged_keys.filter("NOT _known").drop("_known")


def find_rows_with_nulls(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return rows with nulls in required columns, listed comma-separated in `null_columns`."""
    null_checks = {name: isnull(name) for name in required_cols}
    names = concat_ws(
        ",", *(when(is_null, name) for name, is_null in null_checks.items())
    )
    violations = df.filter(reduce(operator.or_, null_checks.values(), lit(False)))
    return violations.withColumn("null_columns", names)


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise `ConstraintError` with a few example rows if `violations` is not empty."""
    if examples := violations.take(_MAX_ERROR_EXAMPLES):
        raise ConstraintError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )
