"""Find hash keys shared by multiple items in a large set of mostly unique keys.

Records are shuffled as packed binary blocks, one per task and key group, to avoid per-row overhead
for the majority that turn out to be unique.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from logweave.llm.arrays import mix, run_offsets
from logweave.llm.tasks import (
    Batches,
    Columns,
    balanced_group_count,
    map_groups,
    map_partitions,
)

MAX_BUFFERED_RECORDS = 1 << 19
_KEY, _ID = 0, 1

RecordExtractor = Callable[[Batches], Iterable[np.ndarray]]


def find_key_collisions(
    items: DataFrame,
    records_of: RecordExtractor,
    expected_records: float,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the records (`key`, `id` and `extra_cols`) whose key also occurs with another id.

    `items` must have a unique `id`. `records_of` converts them to int64 matrices with one record
    per row. `expected_records` is an estimate, used only to choose the number of groups.
    """
    names = ["key", "id", *extra_cols]
    partition_fn = partial(
        _partition_records,
        records_of,
        balanced_group_count(items, expected_records / MAX_BUFFERED_RECORDS),
    )
    # Sort so that a retried task produces the same blocks.
    blocks = map_partitions(
        items.sortWithinPartitions("id"),
        partition_fn,
        "group long, proven boolean, records binary",
    )
    return map_groups(
        blocks,
        partial(_emit_collisions, names),
        ", ".join(f"{name} long" for name in names),
    )


def buffer_records(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, num_records = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_records += len(chunk)
        if num_records >= MAX_BUFFERED_RECORDS:
            yield np.concatenate(buffer)
            buffer, num_records = [], 0
    if num_records:
        yield np.concatenate(buffer)


def _sort_by_key(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the records sorted by key, with the minimum and maximum id for each record's key."""
    records = records.take(np.argsort(records[:, _KEY].copy()), axis=0)
    offsets = run_offsets(records[:, _KEY])
    min_ids, max_ids = (
        np.repeat(ufunc.reduceat(records[:, _ID], offsets[:-1]), np.diff(offsets))
        for ufunc in (np.minimum, np.maximum)
    )
    return records, min_ids, max_ids


def _partition_records(
    records_of: RecordExtractor, groups: int, batches: Batches
) -> Iterator[Columns]:
    """Route each key's min and max id per buffer to the key's group, and salt the other records.

    Two ids are enough to detect the collision, so hot keys do not skew their group.
    """
    for buffer in buffer_records(records_of(batches)):
        records, min_ids, max_ids = _sort_by_key(buffer)
        keys, ids = records[:, _KEY], records[:, _ID]
        is_confirmed = (min_ids < ids) & (ids < max_ids)
        block_ids = (mix(keys, ids * is_confirmed) % groups).astype(
            np.int64
        ) * 2 + is_confirmed
        order = np.argsort(block_ids)
        records, block_ids = records.take(order, axis=0), block_ids[order]
        offsets = run_offsets(block_ids)
        yield {
            "group": block_ids[offsets[:-1]] // 2,
            "proven": block_ids[offsets[:-1]] % 2 == 1,
            "records": [
                records[start:stop].tobytes() for start, stop in pairwise(offsets)
            ],
        }


def _emit_collisions(names: Sequence[str], groups: Batches) -> Iterator[Columns]:
    for group in groups:
        is_confirmed = group["proven"].to_numpy(zero_copy_only=False)
        confirmed, candidates = (
            np.frombuffer(b"".join(blocks.to_pylist()), np.int64).reshape(
                -1, len(names)
            )
            for blocks in (
                group["records"].filter(is_confirmed),
                group["records"].filter(~is_confirmed),
            )
        )
        candidates, min_ids, max_ids = _sort_by_key(candidates)
        yield dict(
            zip(names, np.concatenate([confirmed, candidates[min_ids < max_ids]]).T)
        )
