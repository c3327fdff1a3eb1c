"""Projections, casts and null filters."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from logweave.functions.sql_text import NULL_STRING, quoted, to_text


def conform_schema(
    df: DataFrame, schema: StructType, exclude: Collection[str] = ()
) -> DataFrame:
    """Conform to `schema`: drop extra columns, cast the rest, and add missing ones as null.

    Columns listed in `exclude` are treated as missing.
    """
    available_columns = set(df.columns).difference(exclude)

    def build_cast_expr(field: StructField) -> str:
        value = quoted(field.name) if field.name in available_columns else "NULL"
        return (
            f"CAST({value} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        )

    return df.selectExpr(*map(build_cast_expr, schema))


def select_as_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns as strings, filling missing columns with null."""
    exprs = {
        field.name: to_text(quoted(field.name), field.dataType) for field in df.schema
    }
    return df.selectExpr(
        *(f"{exprs.get(name, NULL_STRING)} AS {quoted(name)}" for name in columns)
    )


def cast_all_to_string(df: DataFrame) -> DataFrame:
    """Cast every column to string."""
    return select_as_strings(df, df.columns)


def drop_null_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this allows filter pushdown."""
    predicates = [f"{quoted(name)} IS NOT NULL" for name in columns]
    return df.where(" AND ".join(predicates)) if predicates else df


def fan_out(df: DataFrame, *projections: Mapping[str, str]) -> DataFrame:
    """Expand each row into one row per projection, in a single pass.

    A projection maps column names to SQL expressions. Columns defined only by other projections
    are filled with string-typed nulls.
    """
    names = list(dict.fromkeys(name for proj in projections for name in proj))
    exprs = [
        [f"{proj.get(name, NULL_STRING)} AS {quoted(name)}" for name in names]
        for proj in projections
    ]
    if len(exprs) == 1:
        return df.selectExpr(*exprs[0])
    structs = ", ".join(f"struct({', '.join(row_exprs)})" for row_exprs in exprs)
    return df.selectExpr(f"inline(array({structs}))")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of job state that can be read without a Python worker."""
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer eliminate joins against it."""
    return spark.range(0).select().to(schema.toNullable()).limit(0)
