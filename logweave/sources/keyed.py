"""Tables bucketed by a lookup key, Spark's substitute for an index."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from logweave.functions.sql_text import string_literal, quoted
from logweave.operators.skew import HotKeys
from logweave.sources.files import Folder

_HOT_KEY_COLUMN = "hot_key"
_LAYOUT_FILE = "layout.json"


@dataclass(frozen=True)
class BucketedTable:
    """A table bucketed and sorted by `keys` that can be reused across sessions.

    A key lookup reads one bucket, and joins and aggregations on the keys need no shuffle. Since one
    task reads a whole bucket, hot keys go in a separate partition that is read without bucketing.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]

    def exists(self) -> bool:
        """Return whether the table exists. Raise `ValueError` if it is bucketed by other keys."""
        return Folder(self.spark, self.path).exists(_LAYOUT_FILE) and bool(
            self._layout()
        )

    def ensure(
        self, df: DataFrame, hot_keys: HotKeys = HotKeys(), buckets: int | None = None
    ) -> None:
        """Create the table from `df` if it does not exist. `hot_keys` applies to the first key.

        `buckets` defaults to the number of shuffle partitions.
        """
        if self.exists():
            return
        folder = Folder(self.spark, self.path)
        name = folder.fresh_name("keyed_")
        buckets = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        flagged_df = df.withColumn(
            _HOT_KEY_COLUMN, (hot_keys.pieces(self.keys[0]) > 1).cast("int")
        )
        # Use one write task per bucket, or several if the bucket is oversized.
        writer = flagged_df.hint("rebalance", buckets, *self.keys).write.partitionBy(
            _HOT_KEY_COLUMN
        )
        bucketed_writer = writer.bucketBy(buckets, *self.keys).sortBy(*self.keys)
        bucketed_writer.saveAsTable(name, format="parquet", path=f"{self.path}/{name}")
        schema_ddl = df.schema.toNullable().toDDL()
        layout = {
            "name": name,
            "keys": list(self.keys),
            "buckets": buckets,
            "columns": schema_ddl,
        }
        folder.publish_text(_LAYOUT_FILE, json.dumps(layout))

    def read(self) -> DataFrame:
        bucketed_df, hot_df = self._parts()
        return bucketed_df if hot_df is None else bucketed_df.unionByName(hot_df)

    def totals_for(self, owners: DataFrame, **aggregations: Column) -> DataFrame:
        """Left join per-key aggregates onto `owners`. Keys with no matching rows get nulls."""
        bucketed_df, hot_df = self._parts()
        joined_df = self._with_totals(owners, bucketed_df, aggregations)
        if hot_df is None:
            return joined_df
        hot_aggs = {f"_hot_{name}": expr for name, expr in aggregations.items()}
        coalesced_cols = {name: coalesce(name, f"_hot_{name}") for name in aggregations}
        return (
            self._with_totals(joined_df, hot_df, hot_aggs)
            .withColumns(coalesced_cols)
            .drop(*hot_aggs)
        )

    def _layout(self) -> dict:
        layout = json.loads(Folder(self.spark, self.path).read_text(_LAYOUT_FILE))
        if layout["keys"] != list(self.keys):
            raise ValueError(
                f"{self.path} exists, but is not clustered on {list(self.keys)}"
            )
        return layout

    def _parts(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the bucketed rows and the hot-key rows, if any.

        Registers the table if needed, since Spark only reads bucketing metadata from the catalog.
        """
        layout = self._layout()
        keys_sql = ", ".join(map(quoted, self.keys))
        name = layout["name"]
        schema_ddl = layout["columns"]
        if not self.spark.catalog.tableExists(name):
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}, {_HOT_KEY_COLUMN} INT) USING parquet"
                f" PARTITIONED BY ({_HOT_KEY_COLUMN}) CLUSTERED BY ({keys_sql}) SORTED BY ({keys_sql})"
                f" INTO {layout['buckets']:d} BUCKETS LOCATION {string_literal(f'{self.path}/{name}')}"
            )
            self.spark.catalog.recoverPartitions(name)
        hot_dir = Folder(self.spark, f"{self.path}/{name}/{_HOT_KEY_COLUMN}=1")
        hot_df = (
            self.spark.read.schema(schema_ddl).parquet(hot_dir.path)
            if hot_dir.exists()
            else None
        )
        return (
            self.spark.table(name)
            .filter(f"{_HOT_KEY_COLUMN} = 0")
            .drop(_HOT_KEY_COLUMN),
            hot_df,
        )

    def _with_totals(
        self, owners: DataFrame, df: DataFrame, aggregations: dict[str, Column]
    ) -> DataFrame:
        agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
        return owners.join(
            df.groupBy(*self.keys).agg(*agg_exprs), list(self.keys), "left"
        )
