import random
from collections import Counter
from itertools import cycle

import pytest

from logweave.llm.mixing import (
    apply_mix,
    weights_by_name,
    plan_mix,
    cyclic_weights,
    allocate_budget,
)
from tests.llm.corpora import edge_case_documents
from tests.support import make_df, collect_sorted

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def reference_mix_targets(sizes, weights):
    targets, budget = {}, sum(sizes.values())
    while True:
        uncapped = [source for source in sizes if source not in targets]
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if weights[source] * budget_per_weight > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: weights[source] * budget_per_weight for source in uncapped
            }
        targets |= {source: 3 * sizes[source] for source in over_cap}


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    rows = [(1, 1.0), (12, 1.0), (90, 1.0), (9, 0.0)]
    sources_df = make_df(spark, "source_size long, weight double", *rows)
    assert collect_sorted(allocate_budget(sources_df, 100, 3), "target") == [
        (0,),
        (3,),
        (36,),
        (61,),
    ]
    assert collect_sorted(allocate_budget(sources_df, 9999, 3), "target") == [
        (0,),
        (3,),
        (36,),
        (270,),
    ]


def test_mix_approximates_source_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    doc_counts = {
        "B": 4,
        "a": 900,
        "b": 150,
        "z": 120,
        "é": 40,
        "\uffff": 300,
        "🙂": 200,
        None: 250,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n, "x\ty\xa0z " * rng.randrange(60), source)
        for n, source in enumerate(sources)
    ]
    corpus_df = make_df(spark, DOCUMENTS_SCHEMA, *rows)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += 2 * text.count("x")
    targets = reference_mix_targets(sizes, dict(zip(doc_counts, cycle([5, 2, 1]))))

    plan = collect_sorted(plan_mix(corpus_df, cyclic_weights(5, 2, 1)))
    sampled_words = Counter()
    assert len(plan) == len(rows)
    for _, size, source_size, target, word_count, copies, source in plan:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert (
            word_count == copies * size
            and copies <= 3
            and abs(copies - target / source_size) < 1
        )
        sampled_words[source] += word_count
    assert sampled_words == pytest.approx(targets, abs=8)
    assert (
        collect_sorted(plan_mix(corpus_df.repartition(5), cyclic_weights(5, 2, 1)))
        == plan
    )
    assert collect_sorted(plan_mix(corpus_df, cyclic_weights(5, 2, 1), seed=1)) != plan


def test_edge_case_rows_are_upsampled_with_all_columns(spark):
    edge_case_df = edge_case_documents(spark)
    mixed_df = apply_mix(
        edge_case_df, plan_mix(edge_case_df, weights_by_name({"web": 1, None: 1}))
    )
    copies = dict(collect_sorted(mixed_df.groupBy("doc_id").count()))
    assert mixed_df.columns == edge_case_df.columns
    assert [copies.get(doc_id) for doc_id in (1, 2, 3, 5, 6, 2**63 - 1)] == [
        3,
        3,
        None,
        3,
        3,
        2,
    ]


def test_empty_input_and_null_text(spark):
    assert plan_mix(make_df(spark, DOCUMENTS_SCHEMA), cyclic_weights(1)).collect() == []
    plan_df = plan_mix(
        make_df(spark, DOCUMENTS_SCHEMA, (1, None, None)), cyclic_weights(1)
    )
    assert collect_sorted(plan_df) == [(1, 0, 0, 0.0, 0, 0, None)]
