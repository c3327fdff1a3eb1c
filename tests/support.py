"""Helpers to build small tables and to compare results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from logweave.operators.shaping import create_local_df
from logweave.schemas import INPUT_SCHEMAS

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "DECIMAL(38,10)": "decimal(38,10)",
}


def sample_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_df(spark: SparkSession, schema_ddl: str, *rows: Sequence) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return create_local_df(
        spark, (dict(zip(schema.names, row, strict=True)) for row in rows), schema
    )


def with_first_attempt_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task's first attempt after it has emitted all its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


def write_tables(output_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write every input table, empty unless given. Rows without a sync_id are numbered in order."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        rows = [
            {"sync_id": sync_id, **row}
            for sync_id, row in enumerate(tables.get(name, ()), 1)
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def collect_sorted(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    return _sort_rows((result.select(*columns) if columns else result).collect())


def _query_duckdb(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection.sql(sql)


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _sort_rows(_query_duckdb(sql, data_dir).fetchall())


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the DuckDB query, comparing doubles with a tolerance."""
    relation = _query_duckdb(sql, data_dir)
    expected_types = [_SPARK_TYPES[str(duckdb_type)] for duckdb_type in relation.types]
    assert result.dtypes == list(zip(relation.columns, expected_types))
    actual = collect_sorted(result)
    expected = _sort_rows(relation.fetchall())
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} should be {expected_row}"
    assert len(actual) == len(expected)


def _is_close(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return value == wanted


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan. After an action on the same DataFrame, this is the final plan."""
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_operator_output_rows(result: DataFrame, operator: str) -> int:
    """Run a query and count the output rows of plan nodes whose name contains `operator`."""
    return _sum_plan_metric(
        result, "numOutputRows", lambda node_name: operator in node_name
    )


def rows_shuffled(result: DataFrame) -> int:
    """Run a query and count the shuffle records written."""
    return _sum_plan_metric(
        result, "shuffleRecordsWritten", lambda node_name: node_name == "Exchange"
    )


def spy_on_saves(monkeypatch, module, measure: Callable[[DataFrame], object]) -> list:
    """Patch `module.save` and return a list that records `measure(df)` for each saved DataFrame."""
    measurements, original_save = [], module.save

    def save_spy(df: DataFrame, **metrics):
        measurements.append(measure(df))
        return original_save(df, **metrics)

    monkeypatch.setattr(module, "save", save_spy)
    return measurements


def _sum_plan_metric(
    result: DataFrame, metric: str, node_filter: Callable[[str], bool]
) -> int:
    def sum_subtree(node) -> int:
        node_name = node.nodeName()
        metrics = node.metrics()
        children = node.children()
        if node_name == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node_name.endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = metrics.apply(metric).value() if node_filter(node_name) else 0
        return node_value + sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )

    result.collect()
    return sum_subtree(result._jdf.queryExecution().executedPlan())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def check_all(check: Callable[[str], None], names: Iterable[str]) -> None:
    """Run a check for every name concurrently and report all failures together.

    A query over a small table leaves most cores idle, so this is several times faster than a loop.
    """
    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(check, name) for name in names}
    failures = {
        name: error for name, future in futures.items() if (error := future.exception())
    }
    if failures:
        raise BaseExceptionGroup(
            f"failed for {', '.join(failures)}", list(failures.values())
        )
