"""SQL string builders for expressions that jobs apply to every column.

Spark parses a SQL string in one JVM call, whereas building the equivalent `Column` takes dozens.
Identifiers and values must be escaped with `quoted` and `string_literal`.
"""

from __future__ import annotations

from pyspark.sql.types import DataType, DecimalType, StringType

FINGERPRINT_BYTES = 16
NULL_STRING = "CAST(NULL AS STRING)"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def to_text(expr: str, data_type: DataType) -> str:
    """Cast an expression to string. Decimals have no exponent or trailing fractional zeros."""
    if isinstance(data_type, StringType):
        return expr
    # Unlike CAST, TRY_CAST formats decimals in plain notation regardless of ANSI mode.
    cast_expr = f"TRY_CAST({expr} AS STRING)"
    if isinstance(data_type, DecimalType) and data_type.scale > 0:
        return f"TRIM(TRAILING '.' FROM TRIM(TRAILING '0' FROM {cast_expr}))"
    return cast_expr


def fill_default(expr: str, default: str | None) -> str:
    """Replace nulls with `default`, if given. Empty strings are left unchanged."""
    return expr if default is None else f"coalesce({expr}, {string_literal(default)})"


def fingerprint(*exprs: str) -> str:
    """Build a 128-bit hash of a list of string expressions, distinguishing null from ''.

    Each value is length-prefixed, so distinct lists never have the same encoding. Across a
    trillion lists, the probability of any collision is about one in 10^15.
    """
    encoded = ", ".join(
        f"coalesce(octet_length({expr}) || ':' || {expr}, '-')" for expr in exprs
    )
    return f"unhex(left(sha2(concat({encoded}), 256), {2 * FINGERPRINT_BYTES}))"
