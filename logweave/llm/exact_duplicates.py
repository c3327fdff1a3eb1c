"""Exact deduplication using an extendible hash index (Fagin et al., 1979) on shared storage.

The index stores one entry per distinct text, in bucket files partitioned by hash prefix. An insert
splits buckets that would overflow and rewrites only the affected buckets. Each bucket is owned by
one task, which resolves hash collisions by chaining entries and comparing their bytes.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit
from xxhash import xxh3_64_intdigest

from logweave.llm.rows import select_id_and_text
from logweave.llm.tasks import (
    Batches,
    Columns,
    map_text_slices,
    map_partitions,
    materialize,
    get_shuffle_partitions,
    split_batches_by_size,
)
from logweave.sources.files import Folder
from logweave.sources.scratch import scratch_path

KEY_BITS = 63
# Caps the broadcast directory at 64 MB. Buckets at this depth grow instead of splitting.
MAX_DEPTH = 24
BUCKET_BYTES = 64 << 20
# Small indexes use smaller buckets, down to this size, so that every owner task is assigned some.
_MIN_BUCKET_BYTES = 64 << 10
_MAX_BUFFERED_BYTES = 16 << 20
_ENTRY_OVERHEAD_BYTES = 100
_ENTRY_SCHEMA = "key long, text binary, size long, text_sha256 string, keep_id long, group_size long"
_WRITTEN_SCHEMA = f"{_ENTRY_SCHEMA}, ids array<long>, bucket int"
_ROUTED_SCHEMA = "owner int, bucket int, key long, text binary, keep_id long, group_size long, ids array<long>"
# Sentinel bucket id for rows that list the duplicates combined map-side into document `keep_id`.
_FOLDED = 0

HashFunction = Callable[[bytes], int]


@dataclass(frozen=True)
class BucketDirectory:
    """Maps each key prefix to its bucket.

    A bucket id is a 1 bit followed by the prefix that its keys share, so splitting bucket `n`
    produces `2n` and `2n + 1`.
    """

    slots: np.ndarray

    @classmethod
    def of(cls, buckets: Iterable[int]) -> BucketDirectory:
        bucket_ids = np.fromiter(buckets, np.int32)
        unused_bits = _bucket_depths(bucket_ids).max() - _bucket_depths(bucket_ids)
        order = np.argsort(bucket_ids << unused_bits)
        return cls(np.repeat(bucket_ids[order], 1 << unused_bits[order]))

    @property
    def depth(self) -> int:
        return len(self.slots).bit_length() - 1

    def buckets_of(self, keys: np.ndarray) -> np.ndarray:
        return self.slots[keys >> (KEY_BITS - self.depth)]

    def split(self, buckets: np.ndarray) -> BucketDirectory:
        """Split the given buckets in two, doubling the directory first if any has a single slot."""
        if _bucket_depths(buckets).max() == self.depth:
            return BucketDirectory(np.repeat(self.slots, 2)).split(buckets)
        slots = self.slots.copy()
        indices = np.flatnonzero(np.isin(self.slots, buckets))
        next_bit = indices >> (self.depth - _bucket_depths(slots[indices]) - 1) & 1
        slots[indices] = 2 * slots[indices] + next_bit
        return BucketDirectory(slots)

    def grown(
        self, keys: np.ndarray, sizes: np.ndarray, capacity: int, max_depth: int
    ) -> BucketDirectory:
        """Split buckets until each fits within `capacity` or reaches `max_depth`."""
        buckets, inverse = np.unique(self.buckets_of(keys), return_inverse=True)
        overfull = buckets[
            (np.bincount(inverse, sizes) > capacity)
            & (_bucket_depths(buckets) < max_depth)
        ]
        return (
            self.split(overfull).grown(keys, sizes, capacity, max_depth)
            if len(overfull)
            else self
        )


def _bucket_depths(buckets: np.ndarray) -> np.ndarray:
    return np.frexp(buckets)[1] - 1


class TextIndex:
    """A persistent index of distinct texts that can be reopened in later sessions.

    Texts are compared after ASCII lowercasing. An insert commits when its new bucket directory is
    published, so an interrupted insert has no effect. Only one writer is supported at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_bytes: int = BUCKET_BYTES,
        hash_of: HashFunction = xxh3_64_intdigest,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._bucket_bytes = bucket_bytes
        self._hash_of = hash_of
        versions = [
            name for name in self._folder.names() if name.startswith("directory-")
        ]
        manifest = json.loads(self._folder.read_text(versions[-1])) if versions else {}
        self._version = manifest.get("version", 0)
        # Maps each bucket to the output folder of the insert that last wrote it, or None if empty.
        self.buckets: dict[int, str | None] = dict(manifest.get("buckets", ()))

    def entries(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Read the stored entries of the given buckets, or of all buckets by default."""
        paths = [
            f"{self._folder.path}/{self.buckets[bucket]}/bucket={bucket}"
            for bucket in (self.buckets if buckets is None else buckets)
            if self.buckets.get(bucket)
        ]
        if not paths:
            return self._spark.createDataFrame([], _ENTRY_SCHEMA).limit(0)
        return self._spark.read.schema(_ENTRY_SCHEMA).parquet(*paths)

    def insert(self, documents: DataFrame) -> DataFrame:
        """Insert documents with new ids and return their rows in the `find_exact_duplicates` schema.

        Duplicate groups include documents from earlier inserts.
        """
        texts = select_id_and_text(documents)
        owners = get_shuffle_partitions(documents)
        new_directory, affected_buckets, output_buckets = self._make_room(
            BucketDirectory.of(self.buckets or [1]), texts
        )

        route = partial(
            _route_keys, self._spark.sparkContext.broadcast(new_directory), owners
        )
        # Sort so that a retried task combines the same duplicates.
        sorted_df = texts.sortWithinPartitions("id")
        incoming_df = map_partitions(
            sorted_df,
            partial(_combine_duplicates, self._hash_of, route),
            _ROUTED_SCHEMA,
        )
        existing_df = map_partitions(
            self.entries(affected_buckets),
            partial(_reroute_entries, route),
            _ROUTED_SCHEMA,
        )
        routed_df = incoming_df.union(existing_df).repartitionById(owners, "owner")
        merged_df = map_partitions(
            routed_df.sortWithinPartitions("bucket", "key"),
            _merge_collision_chains,
            _WRITTEN_SCHEMA,
        )
        output_dir = self._folder.fresh_name("entries-")
        merged_df.write.partitionBy("bucket").parquet(
            f"{self._folder.path}/{output_dir}"
        )

        buckets = {
            bucket: self.buckets.get(bucket)
            for bucket in np.unique(new_directory.slots).tolist()
        }
        self._publish(buckets | dict.fromkeys(output_buckets, output_dir))
        return _dedup_decisions(
            self._spark.read.schema(_WRITTEN_SCHEMA).parquet(
                f"{self._folder.path}/{output_dir}"
            )
        )

    def _make_room(
        self, directory: BucketDirectory, texts: DataFrame
    ) -> tuple[BucketDirectory, list[int], list[int]]:
        """Return the resized directory, the affected existing buckets and the buckets to write.

        Sizes are aggregated by key prefix, using two more bits than the expected bucket depth.
        """
        incoming_df = map_text_slices(
            texts, partial(_entry_sizes, self._hash_of), "key long, size long"
        )
        existing_df = self.entries().selectExpr("key", "size", "false AS new")
        combined_df = existing_df.union(incoming_df.withColumn("new", lit(True)))
        distinct = combined_df.groupBy("key", "size").agg(F.max("new").alias("new"))
        distinct = materialize(distinct, size=F.sum("size"))
        total_bytes = distinct.metrics["size"] or 0
        capacity = min(
            self._bucket_bytes,
            max(total_bytes // get_shuffle_partitions(texts), _MIN_BUCKET_BYTES),
        )
        depth = min(
            max(directory.depth, (total_bytes // capacity).bit_length() + 2), MAX_DEPTH
        )
        prefix = col("key").bitwiseAND(-1 << (KEY_BITS - depth))
        prefix_stats = (
            distinct.rows.groupBy(prefix).agg(F.sum("size"), F.max("new")).toArrow()
        )
        distinct.discard()

        keys, sizes, has_new = (column.to_numpy() for column in prefix_stats.columns)
        affected_buckets = np.unique(directory.buckets_of(keys[has_new]))
        is_affected = np.isin(directory.buckets_of(keys), affected_buckets)
        new_directory = directory.grown(
            keys[is_affected], sizes[is_affected], capacity, depth
        )
        return (
            new_directory,
            affected_buckets.tolist(),
            np.unique(new_directory.buckets_of(keys[is_affected])).tolist(),
        )

    def _publish(self, buckets: dict[int, str | None]) -> None:
        version = self._version + 1
        manifest = json.dumps({"version": version, "buckets": list(buckets.items())})
        self._folder.publish_text(f"directory-{version:08d}.json", manifest)
        self._version, self.buckets = version, buckets


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document.

    Among texts that are identical after ASCII lowercasing, the largest `doc_id` is kept. Null text
    is treated as empty, and texts are compared in full regardless of length. Ids are handled as in
    `deduplicate_by_id`, and other columns are ignored. Each call builds a new index in the shared
    scratch folder; use `TextIndex` to persist one across batches.
    """
    spark = documents.sparkSession
    return TextIndex(spark, scratch_path(spark, "texts")).insert(documents)


def _normalize_texts(batch: pa.RecordBatch) -> list[bytes]:
    return pc.ascii_lower(batch["text"]).cast(pa.binary()).to_pylist()


def _hash_keys(hash_of: HashFunction, texts: Iterable[bytes]) -> np.ndarray:
    return np.array([hash_of(text) >> (64 - KEY_BITS) for text in texts], np.int64)


def _entry_sizes(hash_of: HashFunction, batch: pa.RecordBatch) -> Columns:
    texts = _normalize_texts(batch)
    return {
        "key": _hash_keys(hash_of, texts),
        "size": [len(text) + _ENTRY_OVERHEAD_BYTES for text in texts],
    }


def _route_keys(directory: Broadcast, owners: int, keys: np.ndarray) -> Columns:
    """Route keys to buckets, and buckets to owners by equal-width range on the bucket's first key."""
    buckets = directory.value.buckets_of(keys)
    owner = (buckets.astype(np.int64) * owners >> _bucket_depths(buckets)) - owners
    return {"owner": owner, "bucket": buckets, "key": keys}


def _combine_duplicates(
    hash_of: HashFunction, route: Callable, batches: Batches
) -> Iterator[Columns]:
    """Combine duplicates within each batch before the shuffle, so frequent texts do not cause skew."""
    for batch in split_batches_by_size(batches, _MAX_BUFFERED_BYTES):
        ids_by_text: dict[bytes, list[int]] = {}
        for text, doc_id in zip(_normalize_texts(batch), batch["id"].to_pylist()):
            ids_by_text.setdefault(text, []).append(doc_id)
        yield {
            **route(_hash_keys(hash_of, ids_by_text)),
            "text": list(ids_by_text),
            "keep_id": [max(ids) for ids in ids_by_text.values()],
            "group_size": [len(ids) for ids in ids_by_text.values()],
            "ids": [[max(ids)] for ids in ids_by_text.values()],
        }
        duplicate_groups = [ids for ids in ids_by_text.values() if len(ids) > 1]
        yield {
            **route(
                _hash_keys(
                    xxh3_64_intdigest, (b"%d" % max(ids) for ids in duplicate_groups)
                )
            ),
            "bucket": [_FOLDED] * len(duplicate_groups),
            "text": [b""] * len(duplicate_groups),
            "keep_id": [max(ids) for ids in duplicate_groups],
            "group_size": [len(ids) for ids in duplicate_groups],
            "ids": duplicate_groups,
        }


def _reroute_entries(route: Callable, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        passthrough_cols = {
            name: batch[name] for name in ("text", "keep_id", "group_size")
        }
        yield {
            **route(batch["key"].to_numpy()),
            **passthrough_cols,
            "ids": [[]] * len(batch),
        }


@dataclass
class _Entry:
    """A distinct text. `ids` holds its representative ids from this insert's map-side combine."""

    bucket: int
    key: int
    text: bytes
    keep_id: int
    group_size: int
    ids: list[int]
    size: int = field(init=False)
    text_sha256: str = field(init=False)

    def __post_init__(self) -> None:
        self.size = len(self.text) + _ENTRY_OVERHEAD_BYTES
        self.text_sha256 = hashlib.sha256(self.text).hexdigest()


def _build_collision_chain(rows: Iterable[dict]) -> list[_Entry]:
    """Merge rows that share a hash key into one entry per distinct text."""
    chain: list[_Entry] = []
    for row in rows:
        entry = next((entry for entry in chain if entry.text == row["text"]), None)
        if entry is None or entry.bucket == _FOLDED:
            chain.append(_Entry(**row))
        else:
            entry.keep_id = max(entry.keep_id, row["keep_id"])
            entry.group_size += row["group_size"]
            entry.ids += row["ids"]
    return chain


def _merge_collision_chains(batches: Batches) -> Iterator[Columns]:
    def to_columns(entries: list[_Entry]) -> Columns:
        return {
            name: [vars(entry)[name] for entry in entries] for name in vars(entries[0])
        }

    rows = (
        row
        for batch in split_batches_by_size(batches)
        for row in batch.drop_columns("owner").to_pylist()
    )
    buffer, buffered_bytes = [], 0
    for _, key_rows in groupby(rows, itemgetter("bucket", "key")):
        chain = _build_collision_chain(key_rows)
        buffer += chain
        buffered_bytes += sum(entry.size for entry in chain)
        if buffered_bytes >= _MAX_BUFFERED_BYTES:
            yield to_columns(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield to_columns(buffer)


def _dedup_decisions(written_df: DataFrame) -> DataFrame:
    is_duplicate_list = col("bucket") == _FOLDED
    representatives_df = written_df.filter(~is_duplicate_list).select(
        explode("ids").alias("sent_id"), "keep_id", "group_size", "text_sha256"
    )
    duplicates_df = written_df.filter(is_duplicate_list).selectExpr(
        "keep_id AS sent_id", "ids"
    )
    doc_id = explode(coalesce("ids", array("sent_id")))
    members_df = representatives_df.join(duplicates_df, "sent_id", "left").withColumn(
        "doc_id", doc_id
    )
    return members_df.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
    )
