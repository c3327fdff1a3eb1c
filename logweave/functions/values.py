"""Column expressions for dates, timestamps, paths, JSON and seeded random values."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    call_function,
    concat,
    explode,
    expr,
    from_json,
    get,
    get_json_object,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches a string, a structural character, or a number or literal.
_JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[{}\[\],:]|[^\s"{}\[\],:]++'


def as_column(value: Column | str) -> Column:
    """Convert a column name to a `Column`, passing `Column` inputs through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def truncate_to_day(value: Column | str) -> Column:
    """Truncate a timestamp to a date."""
    return as_column(value).cast("date")


def join_path_levels(*parts: Column | str, separator: str = "-") -> Column:
    """Concatenate path levels with `separator`, returning null if any level is null."""
    sep_col = lit(separator)
    return concat(parts[0], *(col for part in parts[1:] for col in (sep_col, part)))


def json_field(document: Column | str, key: str) -> Column:
    """Extract the raw JSON value of a top-level key, with whitespace between tokens removed.

    Strings keep their quotes, JSON null is returned as `null`, and numbers are never rounded or
    reformatted. For duplicate keys, the last occurrence is used. The result is SQL null if the
    document is not a valid JSON object or lacks the key.
    """

    def extract_value(tokens: Column) -> Column:
        def matches_key(token: Column) -> Column:
            unescaped = get_json_object(concat(lit("["), token, lit("]")), "$[0]")
            is_exact_match = token == json.dumps(key, ensure_ascii=False)
            return is_exact_match | (token.contains("\\") & (unescaped == key))

        def scan_token(state: Column, pos: Column) -> Column:
            token = tokens[pos]
            is_top_level = state.depth == 1
            starts_value = is_top_level & (token == ":") & matches_key(tokens[pos - 1])
            ends_value = (
                is_top_level & token.isin(",", "}") & (state.stop < state.start)
            )
            depth_delta = token.isin("{", "[").cast("int") - token.isin("}", "]").cast(
                "int"
            )
            return struct(
                (state.depth + depth_delta).alias("depth"),
                when(starts_value, pos + 1).otherwise(state.start).alias("start"),
                when(ends_value, pos).otherwise(state.stop).alias("stop"),
            )

        def finish(state: Column) -> Column:
            value_tokens = F.slice(tokens, state.start + 1, state.stop - state.start)
            return when(state.start > 0, array_join(value_tokens, ""))

        initial = expr("struct(0 AS depth, 0 AS start, 0 AS stop)")
        return aggregate(
            sequence(lit(0), size(tokens) - 1), initial, scan_token, finish
        )

    tokens = regexp_extract_all(document, lit(_JSON_TOKEN), 0)
    return when(_is_json_object(document), transform(array(tokens), extract_value)[0])


def _is_json_object(document: Column | str) -> Column:
    # Spark stops parsing after the first complete value. To detect trailing content, wrap the
    # document and its checksum in an array and verify that the checksum is the second element.
    checksum = xxhash64(document).cast("string")
    wrapped = concat(lit("["), document, lit(',{"checksum":"'), checksum, lit('"}]'))
    parsed = from_json(wrapped, "array<struct<checksum: string>>", _STRICT_JSON)
    return get(parsed, 1)["checksum"] == checksum


def explode_value(value: Column | str, dtype: DataType) -> Column:
    """Emit one row per array element, one row for a non-array value, and no rows for null."""
    return explode(
        value if isinstance(dtype, ArrayType) else array_compact(array(value))
    )


def moment(time: datetime) -> Column:
    """A wall-clock time as a literal without a zone, whatever zone the session is in."""
    if time.tzinfo is not None:
        raise ValueError(f"expected a wall-clock time without a zone, got {time}")
    return lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def bucket_index(number: Column | str, width: int) -> Column:
    """Return the index of the bucket of size `width` containing `number` (floor division)."""
    number = as_column(number)
    return call_function("div", number, lit(width)) - (number % width < 0).cast("int")


def time_bucket_index(time: Column | str, interval: timedelta) -> Column:
    """Return the time bucket index of a wall-clock time, independent of time zone and DST."""
    seconds = (as_column(time).cast("timestamp_ntz") - moment(datetime.min)).cast(
        "long"
    )
    return call_function("div", seconds, lit(interval // timedelta(seconds=1)))


def time_bucket_start(bucket: Column | str, interval: timedelta) -> Column:
    """Return the wall-clock start time of a bucket from `time_bucket_index`."""
    return moment(datetime.min) + as_column(bucket) * lit(interval)


def random_in_range(
    low: Column | int, high: Column | int, seed: int, *key: Column | str
) -> Column:
    """Return a uniformly distributed integer from `low` to `high` inclusive.

    The value is deterministic for a given seed and key, regardless of partitioning, input order
    or task retries.
    """
    return lit(low) + pmod(xxhash64(lit(seed), *key), lit(high - low + 1))
