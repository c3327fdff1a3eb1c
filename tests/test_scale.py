"""Tests for operators that distribute large and skewed inputs across tasks."""

import random
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from logweave.algorithms import k_core
from logweave.algorithms.links import both_ways
from logweave.operators import numbering, overlap, unseen
from logweave.operators.changes import incremental_filter, ordered_extract
from logweave.operators.numbering import number_by_ranges, number_rows
from logweave.operators.ordered import (
    SlicedWindow,
    lead_value,
    max_before,
    previous,
    sum_before,
)
from logweave.operators.skew import HotKeys, find_hot_keys, lookup, salted_join
from logweave.operators.snapshots import latest_snapshot
from logweave.operators.versions import collapse_unchanged_versions
from logweave.sources.scratch import save
from logweave.sources.tables import Tables
from tests.support import (
    make_df,
    get_physical_plan,
    count_operator_output_rows,
    collect_sorted,
    settings,
)

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def get_max_task_row_fraction(df) -> float:
    """Return the fraction of rows produced by the largest task in the final stage."""
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a log of three million versions, a third of which belong to id 0."""
    versions_df = spark.range(0, 3_000_000, 1, 16).selectExpr(
        "id AS sync_id", "IF(id % 3 = 0, 0, id % 5000) AS id", "xxhash64(id) AS value"
    )
    return save(versions_df).rows


def test_find_hot_keys_detects_only_skewed_key(spark, skewed):
    salt_counts_df = spark.range(5000).select(
        "id", find_hot_keys(skewed, "id").pieces("id").alias("n")
    )
    assert collect_sorted(salt_counts_df.filter("n > 1")) == [(0, 16)]


def test_snapshot_partially_deduplicates_before_shuffle(skewed):
    plan = get_physical_plan(latest_snapshot(skewed))
    assert plan.count("Exchange") == 1
    assert "Partial" in plan.partition("Exchange")[2]


def test_lookup_uses_skew_join_between_steps_partitioned_by_join_key(spark, skewed):
    small_partition_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    }
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF | small_partition_conf):
        latest_df = latest_snapshot(skewed).selectExpr("id", "value AS newest")
        counts_df = (
            lookup(skewed, latest_df, "id")
            .groupBy("id")
            .agg(expr("count_if(value < newest)"))
        )
        assert len(counts_df.collect()) == 5000
        assert "skew=true" in get_physical_plan(counts_df)


def test_project_skew_factor_splits_partition_missed_by_spark_default(spark, skewed):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
    }

    def uses_skew_join(conf_overrides) -> bool:
        with settings(
            spark, NO_BROADCAST_OR_COALESCE_CONF | small_partition_conf | conf_overrides
        ):
            result_df = lookup(skewed, spark.range(5000), "id").selectExpr(
                "count(*)", "max(value)"
            )
            assert result_df.collect()[0][0] == 3_000_000
            return "skew=true" in get_physical_plan(result_df)

    assert uses_skew_join({}) and not uses_skew_join(
        {"spark.sql.adaptive.skewJoin.skewedPartitionFactor": 5}
    )


def test_salted_join_distributes_hot_key_across_tasks(spark, skewed):
    names_df = spark.range(5000).selectExpr("id", "string(id) AS name")
    with settings(
        spark, NO_BROADCAST_OR_COALESCE_CONF | {"spark.sql.shuffle.partitions": 32}
    ):
        unsalted_df = salted_join(skewed, names_df, "id", HotKeys(), "sync_id")
        salted_df = salted_join(
            skewed, names_df, "id", find_hot_keys(skewed, "id"), "sync_id"
        )
        assert (
            get_max_task_row_fraction(unsalted_df)
            > 0.33
            > 3 * get_max_task_row_fraction(salted_df)
        )


def test_hot_key_history_scan_is_distributed_across_tasks(spark, skewed):
    with settings(
        spark, NO_BROADCAST_OR_COALESCE_CONF | {"spark.sql.shuffle.partitions": 32}
    ):
        assert (
            get_max_task_row_fraction(
                collapse_unchanged_versions(skewed, ["value"]).filter("versions = 1")
            )
            < 0.11
        )


@pytest.mark.usefixtures("every_key_is_hot")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_joins_match_standard_joins(spark, how):
    left_df = spark.range(60).selectExpr(
        "id", "CASE WHEN id < 30 THEN 1 WHEN id < 45 THEN id END AS k"
    )
    right_df = make_df(
        spark, "k int, v string", (1, "a"), (1, "b"), (31, "c"), (None, "d"), (99, "e")
    )
    expected_df = left_df.join(right_df, "k", how)
    salted_df = salted_join(
        left_df, right_df, "k", find_hot_keys(left_df, "k"), "id", how
    )
    assert collect_sorted(salted_df, *expected_df.columns) == collect_sorted(
        expected_df
    )
    assert collect_sorted(
        lookup(left_df, right_df, "k", how), *expected_df.columns
    ) == collect_sorted(expected_df)


@pytest.mark.usefixtures("every_key_is_hot")
def test_sliced_windows_match_standard_windows(spark):
    df = spark.range(90).selectExpr(
        "id AS at",
        "IF(id % 4 = 0, id % 28, 1) AS k",
        "IF(id % 20 < 9, NULL, hash(id) % 9) AS v",
    )

    def run_scans(hot_keys):
        window = SlicedWindow("k", ["at"], expr("at div 7"), hot_keys)
        scans = {
            "a": previous("at"),
            "b": lead_value("at"),
            "c": max_before("v"),
            "d": sum_before("v"),
        }
        return collect_sorted(window.scan(df, **scans))

    hot_keys = find_hot_keys(df, "k")
    assert hot_keys and run_scans(hot_keys) == run_scans(HotKeys())


def test_row_numbering_is_ordered_and_distributed(spark):
    ids_df = (
        spark.range(5000)
        .selectExpr("IF(id = 7, NULL, id * id * id - 999) AS id")
        .repartition(5)
    )
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        numbered_df = ordered_extract(ids_df)
    assert len(
        numbered_df.inputFiles()
    ) == 8 and "BroadcastHashJoin" in get_physical_plan(numbered_df)
    assert [position for _, position in collect_sorted(numbered_df)] == list(
        range(1, 5001)
    )
    assert number_rows(ids_df.limit(0), ["id"], "n").rows.isEmpty()


@pytest.mark.parametrize("hot_rows", [0, 3000])
def test_numbering_materializes_rows_only_with_hot_key(spark, monkeypatch, hot_rows):
    monkeypatch.setattr(numbering, "_MAX_RANGE_ROWS", 1000)
    key_expr = f"CASE WHEN id < {hot_rows} THEN 5 WHEN id != 4000 THEN id * id - 999 END AS key"
    numbered = number_by_ranges(
        spark.range(5000).selectExpr(key_expr, "id"), "key", ["id"], "n", 11
    )
    assert [row_number for _, _, row_number in collect_sorted(numbered.rows)] == list(
        range(11, 5011)
    )
    assert ("id" in spark.read.parquet(*numbered.rows.inputFiles()).columns) == bool(
        hot_rows
    )


def test_incremental_filter_allows_predicate_pushdown_and_column_pruning(
    spark, odd_dir
):
    users_df = Tables.in_folder(spark, odd_dir).read("users")
    plan = get_physical_plan(
        incremental_filter(users_df, 5, datetime(2024, 12, 1)).select("id", "email")
    )
    assert "PushedFilters: [Or(GreaterThan(id,5),GreaterThan(updated_at" in plan
    assert "ReadSchema: struct<id:bigint,email:string,updated_at:timestamp_ntz>" in plan


@pytest.mark.parametrize(
    ("at_least", "min_jaccard"), [(1, 0.0), (1, 0.3), (3, 0.0), (3, 0.4), (12, 0.7)]
)
def test_overlapping_pairs_match_brute_force(spark, at_least, min_jaccard):
    rng = random.Random(at_least)
    sizes = [rng.choice([1, 2, 5, 15, 30]) for _ in range(60)]
    sets = {
        owner: set(rng.sample(range(size + size // 4 + 2), size))
        for owner, size in enumerate(sizes)
    }
    memberships_df = make_df(
        spark, "o long, m long", *[(o, m) for o in sets for m in sets[o]]
    )
    expected = [
        (a, b, shared_count)
        for a, b in combinations(sets, 2)
        if (shared_count := len(sets[a] & sets[b])) >= at_least
        and shared_count / len(sets[a] | sets[b]) >= min_jaccard
    ]
    assert expected
    assert (
        collect_sorted(
            overlap.find_overlapping_pairs(memberships_df, at_least, min_jaccard),
            "a",
            "b",
            "shared",
        )
        == expected
    )


def test_universal_members_generate_no_candidate_pairs(spark):
    """A self-join on the two members common to every set would produce about 10^11 rows."""
    memberships_df = spark.range(300_000).selectExpr(
        "id", "explode(array(-1L, -2L, id div 2))"
    )
    pairs_df = overlap.find_overlapping_pairs(memberships_df, at_least=3)
    assert collect_sorted(pairs_df.groupBy(expr("b - a"), "shared").count()) == [
        (1, 3, 150_000)
    ]


@pytest.mark.usefixtures("every_key_is_hot")
@pytest.mark.parametrize(("at_least", "giants"), [(1, 2), (3, 2), (3, 5), (3, 40)])
def test_nearest_owners_match_brute_force(spark, monkeypatch, at_least, giants):
    monkeypatch.setattr(overlap, "_LONGEST_TAIL", giants)
    monkeypatch.setattr(overlap, "_TAILS_PER_BLOCK", 9)
    rng = random.Random(giants)
    probs = [0.85] * 5 + [0.05] * 20
    sets = {
        o: {m for m, prob in enumerate(probs) if rng.random() < prob} for o in range(70)
    }
    memberships_df = make_df(
        spark, "o long, m long", *[(o, m) for o in sets for m in sets[o]]
    )
    expected = []
    for owner, members in sets.items():
        ranked = sorted(
            (-len(members & sets[other]), other) for other in sets if other != owner
        )
        neighbors = [
            (other, -neg_overlap)
            for neg_overlap, other in ranked[:4]
            if -neg_overlap >= at_least
        ]
        expected += [(owner, rank, *row) for rank, row in enumerate(neighbors, 1)]
    nearest_df = overlap.find_nearest_owners(memberships_df, at_least, count=4)
    assert collect_sorted(nearest_df, "owner", "place", "other", "shared") == expected


def test_nearest_owner_search_scales_when_all_pairs_overlap(spark):
    """Five members are common to every set, giving about 5 * 10^9 overlapping pairs."""
    memberships_df = spark.range(100_000).selectExpr(
        "id", "explode(array(-1, -2, -3, -4, -5, id div 2))"
    )
    nearest_df = overlap.find_nearest_owners(
        memberships_df, at_least=3, count=2
    ).filter("owner > 1")
    grouped = nearest_df.groupBy(
        "place", "shared", expr("IF(place = 1, owner ^ other, other)")
    )
    assert collect_sorted(grouped.count()) == [(1, 6, 1, 99_998), (2, 5, 0, 99_998)]


@pytest.mark.parametrize("compulsory", [3, 20])
def test_universal_members_generate_no_pairs_for_otherwise_disjoint_sets(
    spark, compulsory
):
    memberships_df = spark.range(2000).selectExpr(
        "id", f"explode(sequence(1, {2 * compulsory})) AS place"
    )
    memberships_df = memberships_df.selectExpr(
        "id", f"IF(place <= {compulsory}, -place, 100 * id + place)"
    )
    pairs_df = overlap.find_overlapping_pairs(
        memberships_df, at_least=3, min_jaccard=0.4
    )
    assert count_operator_output_rows(pairs_df, "Join") == 0 and pairs_df.isEmpty()


@pytest.mark.parametrize("giants", [16, 40])
def test_join_output_is_linear_in_owner_count_with_frequent_members(spark, giants):
    incidence = np.random.default_rng(giants).random((2000, giants)) < 0.5
    memberships_df = make_df(spark, "o long, m long", *np.argwhere(incidence).tolist())
    nearest_df = overlap.find_nearest_owners(memberships_df, at_least=3, count=10)
    assert count_operator_output_rows(nearest_df, "Join") < 50 * len(incidence)
    shared_counts = (
        incidence.astype(int) @ incidence.T * (1 - np.eye(len(incidence), dtype=int))
    )
    assert collect_sorted(nearest_df, "owner", "place", "other") == [
        (owner, rank, other)
        for owner, neighbors in enumerate(
            np.argsort(-shared_counts, stable=True)[:, :10]
        )
        for rank, other in enumerate(neighbors, 1)
        if shared_counts[owner, other] >= 3
    ]


def test_k_core_stops_scanning_pruned_edges(spark, monkeypatch):
    triangle_and_chain = [(0, 1), (1, 2), (0, 2), (2, 3), (3, 4)]
    edges_df = make_df(
        spark,
        "src long, dst long",
        *triangle_and_chain,
        *[(4, n) for n in range(5, 55)],
    )
    edge_counts = []
    monkeypatch.setattr(
        k_core, "both_ways", lambda df: edge_counts.append(df.count()) or both_ways(df)
    )
    assert collect_sorted(k_core.k_core(edges_df, 2), "node") == [(0,), (1,), (2,)]
    assert edge_counts[0] == 55 and edge_counts[-1] <= 5


def test_top_unseen_items_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(unseen, "_POSITIONS_PER_BLOCK", 4)
    lists = {"long": range(30), "short": range(10, 12)}
    seen = {1: set(range(25)), 2: {0, 2, 11, 99}, 3: set(), 4: set(range(30))}
    result_df = unseen.top_unseen_items(
        make_df(
            spark,
            "list string, item int",
            *[(name, i) for name in lists for i in lists[name]],
        ),
        ["item"],
        make_df(
            spark,
            "reader int, list string",
            *[(r, name) for r in seen for name in [*lists, "none"]],
        ),
        make_df(
            spark,
            "reader int, item int",
            *[(r, item) for r in seen for item in seen[r]],
        ),
        count=3,
    )
    assert collect_sorted(result_df) == [
        (reader, name, rank, item)
        for reader in seen
        for name in lists
        for rank, item in enumerate(
            [i for i in lists[name] if i not in seen[reader]][:3], 1
        )
    ]
