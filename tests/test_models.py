"""Validate each model against a dense reference fit or by its accuracy on held-out data."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from logweave.graph.sql import GRAPH_INTEGRITY
from logweave.models import queries
from logweave.models.ability import fit_abilities
from logweave.models.embeddings import embed_nodes
from logweave.models.wording import fit_text_classifier
from logweave.sql import BANK_CTES, CURRENT_CTES, ENTITY_CTES, GRADED_CTES
from tests.support import (
    make_df,
    collect_sorted,
    sample_dir,
    fetch_sql_rows,
    write_tables,
)

TRAIN_PERIOD_FILTER = "created_at < TIMESTAMP '2024-11-01'"


def fit_dense_newton(attempts) -> dict:
    """Fit reference abilities and difficulties using damped Newton steps on the full Hessian."""
    keys = sorted(
        {("User", u) for u, _, _ in attempts}
        | {("Question", q) for _, q, _ in attempts}
    )
    key_index = {key: i for i, key in enumerate(keys)}
    users = np.array([key_index["User", user] for user, _, _ in attempts])
    questions = np.array(
        [key_index["Question", question] for _, question, _ in attempts]
    )
    labels = np.array([row[2] for row in attempts], float)
    params = np.zeros(len(keys))
    for _ in range(25):
        probs = 1 / (1 + np.exp(params[questions] - params[users]))
        gradient = params.copy()
        hessian = np.eye(len(keys))
        for idx, other_idx, sign in ((users, questions, 1), (questions, users, -1)):
            np.add.at(gradient, idx, sign * (probs - labels))
            np.add.at(hessian, (idx, idx), probs * (1 - probs))
            np.add.at(hessian, (idx, other_idx), -probs * (1 - probs))
        step = np.linalg.solve(hessian, gradient)
        params -= step / max(1, abs(step).max())
    assert abs(gradient).max() < 1e-8
    return dict(zip(keys, params))


def test_abilities_and_difficulties_match_dense_fit(spark, data_dir):
    attempts = fetch_sql_rows(
        f"WITH {GRADED_CTES} SELECT user_id, question_id, is_right FROM graded",
        data_dir,
    )
    outcomes = defaultdict(list)
    for user, question, is_correct in attempts:
        outcomes["User", user].append(is_correct)
        outcomes["Question", question].append(is_correct)
    assert collect_sorted(queries.ability_and_difficulty(spark, data_dir)) == [
        (
            *key,
            len(outcomes[key]),
            sum(outcomes[key]),
            pytest.approx(estimate, abs=0.04),
        )
        for key, estimate in fit_dense_newton(attempts).items()
    ]


def test_fit_converges_on_imbalanced_disconnected_groups(spark):
    attempts = (
        [(1, 1, True)] * 3000
        + [(2, 2, n % 9 == 0) for n in range(120)]
        + [(3, 2, True)] * 40
    )
    model = fit_abilities(
        make_df(spark, "user_id long, question_id long, is_right boolean", *attempts)
    )
    estimates = collect_sorted(model.difficulties, "id", "estimate") + collect_sorted(
        model.abilities, "id", "estimate"
    )
    assert [value for _, value in estimates] == pytest.approx(
        list(fit_dense_newton(attempts).values()), abs=0.04
    )


def test_predicted_probabilities_outperform_base_rate(spark):
    data_dir = sample_dir("sf0.01")
    predictions = collect_sorted(queries.predict_right_answers(spark, data_dir))
    holdout_sql = f"SELECT sync_id, user_id, question_id, is_right FROM graded WHERE NOT {TRAIN_PERIOD_FILTER}"
    assert [row[:4] for row in predictions] == fetch_sql_rows(
        f"WITH {GRADED_CTES} {holdout_sql}", data_dir
    )
    ((base_rate,),) = fetch_sql_rows(
        f"WITH {GRADED_CTES} SELECT avg(is_right::INT) FROM graded WHERE {TRAIN_PERIOD_FILTER}",
        data_dir,
    )
    labels, probs = np.array([row[3:] for row in predictions], float).T
    assert np.mean((probs - labels) ** 2) <= 0.8 * np.mean((base_rate - labels) ** 2)


def test_holdout_scores_do_not_leak_into_predictions(spark, tmp_path):
    def predict_probabilities(holdout_score):
        train_ts = datetime(2024, 1, 1)
        holdout_ts = queries.TRAINING_ENDS
        rows = [
            (1, 1, 2, train_ts),
            (2, 1, holdout_score, holdout_ts),
            (3, 9, holdout_score, holdout_ts),
            (4, 1, 0, None),
        ]
        columns = ("id", "user_id", "score", "created_at")
        input_dir = write_tables(
            tmp_path / str(holdout_score),
            questions=[{"id": 1, "score": 2}],
            users_questions=[
                {"question_id": 1, **dict(zip(columns, row))} for row in rows
            ],
        )
        return collect_sorted(
            queries.predict_right_answers(spark, input_dir), "user_id", "chance"
        )

    (_, known_user_prob), (_, new_user_prob) = predict_probabilities(holdout_score=0)
    assert 0.5 < new_user_prob < known_user_prob < 1
    assert predict_probabilities(holdout_score=2) == [
        (1, known_user_prob),
        (9, new_user_prob),
    ]


def _get_recommendations(spark, data_dir):
    """Validate recommendations and return each user's training, holdout and recommended papers."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(list)
    attempts_sql = f"WITH {CURRENT_CTES} SELECT user_id, paper_id, {TRAIN_PERIOD_FILTER} FROM cur_users_papers"
    for row in fetch_sql_rows(attempts_sql, data_dir):
        if None not in row:
            (train if row[2] else holdout)[row[0]].add(row[1])
    for user, rank, paper in collect_sorted(queries.recommend_papers(spark, data_dir)):
        recommended[user].append(paper)
        assert rank == len(recommended[user])
    papers = set().union(*train.values())
    assert recommended.keys() <= train.keys()
    for user, taken in train.items():
        assert len(set(recommended[user]) & (papers - taken)) == len(recommended[user])
        assert len(recommended[user]) == min(10, len(papers - taken))
    return train, holdout, recommended


def test_recommendations_outperform_popularity_baseline(spark):
    train, holdout, recommended = _get_recommendations(spark, sample_dir("sf0.01"))
    user_counts = Counter(paper for taken in train.values() for paper in taken)
    popular = sorted(user_counts, key=lambda paper: (-user_counts[paper], paper))
    baseline = {
        user: [p for p in popular if p not in taken][:10]
        for user, taken in train.items()
    }
    hits, baseline_hits = (
        sum(bool(holdout[user] & set(recommendations[user])) for user in train)
        for recommendations in (recommended, baseline)
    )
    assert hits >= 1.5 * baseline_hits > 0


def test_recommends_all_candidates_when_fewer_than_limit(spark, odd_dir):
    _, _, recommended = _get_recommendations(spark, odd_dir)
    assert 0 < max(map(len, recommended.values())) < 10


def test_predicted_concepts_outperform_majority_class_baseline(spark):
    data_dir = sample_dir("sf0.01")
    examples = fetch_sql_rows(
        f"WITH {BANK_CTES} SELECT id, problem, knowledge_point FROM bank", data_dir
    )
    holdout = {example for example in examples if example[0].endswith(("0", "5"))}
    ((majority_class, _),) = Counter(
        example[2] for example in examples if example not in holdout
    ).most_common(1)
    predictions = collect_sorted(queries.predict_concepts(spark, data_dir))
    assert [row[:2] for row in predictions] == sorted(
        {example[:2] for example in holdout}
    )
    accuracy = np.mean([row in holdout for row in predictions])
    assert accuracy >= 0.4 + np.mean(
        [(*row[:2], majority_class) in holdout for row in predictions]
    )


def test_classifier_labels_every_input_using_full_text(spark):
    train_rows = [
        ("Add them up", "sums"),
        ("add 2", "sums"),
        ("三角形 angle", "angles"),
        ("", "blank"),
    ]
    train_df = make_df(spark, "text string, label string", *train_rows)
    expected = {
        "ADD!": "sums",
        "求角": "angles",
        "x " * 50_000 + "angle": "angles",
        "": "sums",
        "?": "sums",
    }
    texts_df = make_df(spark, "text string", *[(text,) for text in expected])
    predictions_df = fit_text_classifier(train_df, "text", "label").predict(
        texts_df, "text", "label"
    )
    assert dict(predictions_df.collect()) == expected
    untrained_df = fit_text_classifier(train_df.limit(0), "text", "label").predict(
        texts_df, "text", "label"
    )
    assert dict(untrained_df.collect()) == dict.fromkeys(expected)


def test_classifier_combines_ambiguous_tokens_to_identify_label(spark):
    grid_df = spark.range(3600).selectExpr(
        "concat('the row', id div 60, ' column', id % 60) AS text",
        "string(id) AS label",
    )
    predictions_df = fit_text_classifier(grid_df, "text", "label").predict(
        grid_df, "text", "guess"
    )
    assert predictions_df.filter("guess = label").count() == 3600


def test_label_pruning_matches_exhaustive_scoring(spark):
    rng = np.random.default_rng(0)
    train_rows = [
        (
            " ".join(f"w{token}" for token in [*rng.zipf(1.5, 6), 99 + n % 70 // 2]),
            str(n % 70),
        )
        for n in range(1500)
    ]
    texts_df = make_df(spark, "text string, label string", *train_rows)
    model = fit_text_classifier(texts_df, "text", "label")
    weights = defaultdict(Counter)
    for token, label, weight in model.evidence.collect():
        weights[token][label] = weight
    for text, _, prediction in model.predict(texts_df, "text", "guess").collect():
        scores = sum((weights[token] for token in text.split()), Counter())
        assert prediction == min(scores, key=lambda label: (-scores[label], label))


def test_embeddings_rank_holdout_edges_above_pairs_sharing_only_a_hub(spark):
    groups = [range(start, start + 8) for start in range(0, 80, 8)]
    holdout = [(group[0], group[1]) for group in groups]
    edges = [
        (a, b)
        for group in groups
        for a in group
        for b in group
        if a < b and (a, b) not in holdout
    ]
    edges += [(80, node) for node in range(81)] + edges[:5]
    nodes_df = spark.range(82).toDF("node")
    embeddings_df = embed_nodes(nodes_df, make_df(spark, "src long, dst long", *edges))
    vectors = np.array([vector for _, vector in collect_sorted(embeddings_df)])
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(np.ones(82), abs=1e-5)
    similarity = vectors @ vectors.T
    cross_group_scores = [
        similarity[a, b] for a in range(80) for b in range(80) if a // 8 != b // 8
    ]
    assert min(similarity[pair] for pair in holdout) > max(cross_group_scores)


def test_user_embeddings_are_similar_to_related_papers_and_concepts(spark):
    data_dir = sample_dir("sf0.01")
    embeddings = queries.node_embeddings(spark, data_dir).collect()
    node_counts = fetch_sql_rows(
        f"SELECT name, total FROM ({GRAPH_INTEGRITY}) WHERE kind = 'node'", data_dir
    )
    assert Counter(row.label for row in embeddings) == dict(node_counts)
    vectors = defaultdict(dict)
    for row in embeddings:
        vectors[row.label][row.id or row.name] = np.array(row.embedding)
    pairs_sql_by_label = {
        "Paper": "SELECT user_id, paper_id FROM takes_rows",
        "Concept": "SELECT user_id, knowledge_point FROM answer_rows"
        " JOIN bank ON bank.id = question_id::TEXT",
    }
    for label, pairs_sql in pairs_sql_by_label.items():
        candidates = np.array(list(vectors[label].values()))
        percentile_ranks = []
        for user, target in set(
            fetch_sql_rows(f"WITH {ENTITY_CTES}, {BANK_CTES} {pairs_sql}", data_dir)
        ):
            user_vector = vectors["User"][str(user)]
            percentile_ranks.append(
                np.mean(
                    candidates @ user_vector < vectors[label][str(target)] @ user_vector
                )
            )
        assert np.mean(percentile_ranks) > 0.8
