"""2D edge partitioning, which keeps edges in place while node values change between iterations.

The ids at each endpoint are hashed into bands, and an edge's two bands determine its grid `cell`.
Each iteration sends a node's value once to every cell that needs it, so the edges are never
reshuffled and no data passes through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
)

# These affect partitioning only, not the result.
LEAST_LINKS_PER_CELL = 50_000
MOST_VALUES_PER_BAND = 1 << 26
# Approximate memory overhead of a hash table row, measured in values.
_ROW_OVERHEAD = 16


@dataclass(frozen=True)
class GridPartitioner:
    """Partitions edges into a square grid by the two endpoint columns in `ends`."""

    ends: tuple[str, str]
    bands: int

    @classmethod
    def sized(
        cls,
        spark: SparkSession,
        ends: tuple[str, str],
        links: int,
        ids: int,
        width: int = 1,
    ) -> GridPartitioner:
        """Create a grid with about one cell per core.

        Uses more cells if `ids` nodes with `width` values each would make a band too large.
        """
        num_cells = min(
            spark.sparkContext.defaultParallelism, links // LEAST_LINKS_PER_CELL
        )
        min_bands = math.ceil(ids * (width + _ROW_OVERHEAD) / MOST_VALUES_PER_BAND)
        return cls(ends, max(1, round(math.sqrt(num_cells)), min_bands))

    @contextmanager
    def holding(self, links: DataFrame) -> Iterator[DataFrame]:
        """Yield the edges partitioned by a new `cell` column, cached until the context exits."""
        partitioned = self._dealt(
            links, self._cell(*map(self._band, self.ends))
        ).persist()
        try:
            partitioned.count()
            yield partitioned
        finally:
            partitioned.unpersist()

    def reach(self, id_col: str) -> Column:
        """Aggregate a node's edges into a bitmask of its neighbors' bands, modulo 64."""
        (neighbor_col,) = set(self.ends) - {id_col}
        return bit_or(_band_bitmask(self._band(neighbor_col))).alias("reach")

    def attach(
        self, cached_edges: DataFrame, node_values: DataFrame, id_col: str
    ) -> DataFrame:
        """Join cached edges to `node_values`, which has one row per `id_col` with its `reach`."""
        all_bands = sequence(lit(0), lit(self.bands - 1))
        replicas = node_values.withColumn("_band", explode(all_bands))
        replicas = replicas.filter(
            col("reach").bitwiseAND(_band_bitmask(col("_band"))) != 0
        )
        bands = (
            self._band(id_col) if name == id_col else col("_band") for name in self.ends
        )
        routed_values = self._dealt(replicas, self._cell(*bands)).drop("reach", "_band")
        return cached_edges.join(routed_values.hint("shuffle_hash"), ["cell", id_col])

    def _band(self, id_col: str) -> Column:
        return pmod(F.hash(id_col), lit(self.bands))

    def _cell(self, row: Column, column: Column) -> Column:
        return row * self.bands + column

    def _dealt(self, rows: DataFrame, cell: Column) -> DataFrame:
        # Use at least two partitions: Spark would reshuffle a single partition for each join.
        return rows.withColumn("cell", cell).repartitionById(
            max(2, self.bands**2), "cell"
        )


def _band_bitmask(band: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), band % 64)
