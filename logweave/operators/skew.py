"""Skew-resistant joins for data where one key accounts for a large share of the rows.

Skew handling never drops rows. Whether a key is detected as hot affects only how its rows are
partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from logweave.functions.sql_text import quoted

ROWS_PER_PIECE = 100_000
# For many-to-many joins, where each row matches every row with the same key on the other side.
FANOUT_ROWS_PER_PIECE = 1_000
MAX_HOT_KEYS = 10_000
MAX_PIECES = 8192
_SAMPLED_PER_PIECE = 50
# The column where `SaltedPartitioner` stores each row's target partition id.
TASK = "_task"


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys with too many rows for one task, grouped by salt bucket count."""

    hashes_by_pieces: Mapping[int, Sequence[int]] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.hashes_by_pieces)

    def pieces(self, key: str) -> Column:
        """Return the salt bucket count for the value in column `key`: 1 unless it is hot."""
        cases = [
            f"WHEN {_key_hash(key)} IN ({', '.join(f'{h}L' for h in hashes)}) THEN {num_salts}"
            for num_salts, hashes in self.hashes_by_pieces.items()
        ]
        return expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else lit(1)


def _key_hash(key: str) -> str:
    """Build SQL that hashes the key as a string, so hot keys match across integer types."""
    return f"xxhash64(CAST({quoted(key)} AS STRING))"


def find_hot_keys(rows: DataFrame, key: str, fans_out: bool = False) -> HotKeys:
    """Estimate which key values, including null, exceed the target row count per salt bucket.

    Reads only the key column and shuffles only a small sample. Keeps the `MAX_HOT_KEYS` most
    frequent keys; any other key has at most 1/10,000 of the rows and is left unsalted.
    """
    rows_per_salt = FANOUT_ROWS_PER_PIECE if fans_out else ROWS_PER_PIECE
    fraction = min(1.0, _SAMPLED_PER_PIECE / rows_per_salt)
    threshold = rows_per_salt * fraction
    counts = (
        rows.select(key).sample(fraction, seed=0).groupBy(expr(_key_hash(key))).count()
    )
    top_keys = (
        counts.filter(f"count > {threshold}").orderBy(desc("count")).take(MAX_HOT_KEYS)
    )
    hashes_by_num_salts: dict[int, list[int]] = {}
    for key_hash, count in top_keys:
        num_salts = min(MAX_PIECES, 2 ** math.ceil(math.log2(count / threshold)))
        hashes_by_num_salts.setdefault(num_salts, []).append(key_hash)
    return HotKeys(hashes_by_num_salts)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    hot_keys: HotKeys,
    spread: str,
    how: str = "inner",
) -> DataFrame:
    """Join on `key`, salting the hot keys in `rows` with a hash of the `spread` column.

    Hot-key rows in `other` are replicated to every salt bucket. This also parallelizes
    many-to-many joins, whose small input hides the size of their output from Spark.
    With no hot keys, falls back to a plain join that reuses any existing partitioning.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied rows")
    if not hot_keys:
        return rows.join(other, key, how)
    num_salts = hot_keys.pieces(key)
    salted = rows.withColumn("_piece", pmod(xxhash64(spread), num_salts).cast("int"))
    replicated = other.withColumn("_piece", explode(sequence(lit(0), num_salts - 1)))
    # On size estimates alone, Spark would coalesce the partitions and broadcast the replicated side.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    on = [key, "_piece"]
    return (
        salted.repartition(num_partitions, *on)
        .join(replicated.hint("merge"), on, how)
        .drop("_piece")
    )


@dataclass(frozen=True)
class SaltedPartitioner:
    """Partitions rows by `key`, salting hot keys with a hash of the `spread` column.

    Co-partitioned tables can be joined on `TASK` and any other columns without a shuffle.
    """

    key: str
    spread: str
    hot: HotKeys

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition by salted key, assigning each row to exactly one partition."""
        return self._sent(
            rows, lambda num_salts: pmod(xxhash64(self.spread), num_salts)
        )

    def join(self, rows: DataFrame, table: DataFrame) -> DataFrame:
        """Co-partition and join `rows` with a table that has few rows per key."""
        replicated = self._sent(
            table, lambda num_salts: explode(sequence(lit(0), num_salts - 1))
        )
        return self.deal(rows).join(replicated, [TASK, self.key])

    def _sent(self, rows: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted = rows.withColumn(
            TASK, salt_fn(least(self.hot.pieces(self.key), lit(num_partitions)))
        )
        partition_id = pmod(
            F.hash(self.key).cast("long") + col(TASK), lit(num_partitions)
        ).cast("int")
        return salted.withColumn(TASK, partition_id).repartitionById(
            num_partitions, TASK
        )


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a table with few rows per key, keeping the join eligible for AQE skew handling.

    Spark broadcasts the table if it is small enough, and otherwise splits skewed partitions of
    `rows`. Splitting requires that both sides come directly from a shuffle added for this join and
    that no downstream step relies on it. A second join key, derived from the first, ensures both.
    """
    aliases = {key: f"_found_{key}" for key in ([on] if isinstance(on, str) else on)}
    pairs = [(quoted(key), quoted(alias)) for key, alias in aliases.items()]
    condition = expr(
        " AND ".join(f"{a} = {b} AND isnull({a}) = isnull({b})" for a, b in pairs)
    )
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def shuffled_lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `lookup` as a shuffle hash join, so a table that grows with the input is not broadcast."""
    return lookup(rows, table.hint("shuffle_hash"), on, how)


def filter_with_parent(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Keep the rows whose `column` matches an `id` in `parents`."""
    return lookup(rows, parents.select("id").toDF(column), column, "left_semi")


def flag_parent(
    rows: DataFrame, column: str, parents: DataFrame, flag: str
) -> DataFrame:
    """Add a boolean `flag` for whether `column` matches a parent `id`. Parent ids must be unique."""
    parent_ids = parents.selectExpr("id", "true").toDF(column, flag)
    return lookup(rows, parent_ids, column, "left").withColumn(flag, isnotnull(flag))
