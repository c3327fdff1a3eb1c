"""CSV reader and writer that round-trip text losslessly.

Null is an empty field and '' is quoted. Quotes are doubled; spaces and line breaks are preserved.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from logweave.operators.shaping import cast_all_to_string, select_as_strings

# Use the quote character for both escape options so that no other character acts as an escape.
_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}

WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Multiline CSV files are not splittable, so keep each one small enough for a single task.
    "maxRecordsPerFile": 1_000_000,
}

READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    # Empty fields are null regardless. The default marker, '', would make quoted '' null too.
    "nullValue": "\uffff\ufffe\uffff",
    # Fail on a header mismatch instead of mapping columns by position.
    "enforceSchema": False,
}


def string_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write UTF-8 CSV files to a new directory, each with a header, even if `df` is empty."""
    cast_all_to_string(df).write.options(**WRITE_OPTIONS).csv(
        path, compression=compression
    )


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    columns: Sequence[str],
    header: Sequence[str] | None = None,
) -> DataFrame:
    """Read `columns` by header name, with all values as strings.

    Columns missing from the header are null, and duplicate names resolve to the first occurrence.
    Passing a known `header` avoids the Spark job that infers it.
    """
    reader = spark.read.options(**READ_OPTIONS)
    if header is not None:
        return select_as_strings(
            reader.schema(string_schema(header)).csv(path), columns
        )
    inferred_columns = reader.csv(path).columns
    renames = _restore_duplicate_headers(inferred_columns)
    # Spark cannot validate a header with duplicate names against a schema.
    raw_df = (
        reader.schema(string_schema(inferred_columns))
        .option("enforceSchema", bool(renames))
        .csv(path)
    )
    return select_as_strings(raw_df.withColumnsRenamed(renames), columns)


def _restore_duplicate_headers(columns: Sequence[str]) -> dict[str, str]:
    """Map the first occurrence of each duplicate column to its name without Spark's index suffix."""
    base_names = {
        name: name.removesuffix(str(index))
        for index, name in enumerate(columns)
        if name.endswith(str(index))
    }
    counts = Counter(base_names.values())
    first_by_base = {base: name for name, base in reversed(base_names.items())}
    return {
        name: base
        for base, name in first_by_base.items()
        if counts[base] > 1 and base not in columns
    }
