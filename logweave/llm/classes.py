"""Connected components over integer ids, computed by partition-local graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, pmod, xxhash64

from logweave.algorithms.components import contract_edges, resolve_final_leaders
from logweave.llm.arrays import mix
from logweave.llm.tasks import Batches, Columns, map_partitions, materialize

LINKS_PER_TASK = 1 << 20


def assign_clusters(edges: DataFrame) -> DataFrame:
    """Label each `id` in the edges (`src`, `dst`) with a `class`: its component's representative id.

    Edges are hashed evenly into partitions of bounded size, regardless of node degree. Each task
    computes its local components, each node takes the lowest-ranked leader proposed by any task,
    and the remaining edges between leaders are passed to the next iteration.
    """
    leader_mappings = []
    while True:
        remaining = materialize(edges)
        num_partitions = max(1, math.ceil(remaining.count / LINKS_PER_TASK))
        partition_id = pmod(xxhash64("src", "dst"), lit(num_partitions)).cast("int")
        local_leaders = map_partitions(
            remaining.rows.repartitionById(num_partitions, partition_id),
            partial(_find_local_leaders, len(leader_mappings)),
            "node long, leader long, rank long",
        )
        if num_partitions == 1:
            return materialize(
                resolve_final_leaders([*leader_mappings, local_leaders.drop("rank")])
            ).rows.toDF("id", "class")
        best_leaders = local_leaders.groupBy("node").agg(
            min_by("leader", "rank").alias("leader")
        )
        leader_mappings.append(materialize(best_leaders).rows)
        edges = contract_edges(remaining.rows, leader_mappings[-1])


def _find_local_leaders(salt: int, batches: Batches) -> Iterator[Columns]:
    """Map each node to the node with the smallest hash in its partition-local component."""
    edges = [
        np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        for batch in batches
    ]
    if not edges:
        return
    endpoints = np.concatenate(edges, axis=1).ravel()
    ranks, first_index, inverse = np.unique(
        mix(endpoints, salt).view(np.int64), return_index=True, return_inverse=True
    )
    parents = np.arange(len(ranks))
    pairs = inverse.reshape(2, -1)
    while pairs.size:
        np.minimum.at(parents, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        pairs = parents[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    yield {
        "node": endpoints[first_index],
        "leader": endpoints[first_index[parents]],
        "rank": ranks[parents],
    }
