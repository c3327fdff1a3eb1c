"""Check that answer prediction and its training do not broadcast data through the driver."""

from datetime import datetime

from logweave.models import ability, queries
from tests.support import count_operator_output_rows, spy_on_saves, write_tables


def test_training_does_not_broadcast_estimates(spark, tmp_path, monkeypatch):
    attempts = [
        {
            "id": n,
            "user_id": 1,
            "question_id": 1,
            "score": 2,
            "created_at": datetime(2024, n, 1),
        }
        for n in (1, 2, 12)
    ]
    input_dir = write_tables(
        tmp_path, questions=[{"id": 1, "score": 2}], users_questions=attempts
    )
    broadcast_counts = spy_on_saves(
        monkeypatch,
        ability,
        lambda df: count_operator_output_rows(df, "BroadcastExchange"),
    )
    (prediction,) = queries.predict_right_answers(spark, input_dir).collect()
    assert prediction.chance > 0.5 and set(broadcast_counts) == {0}


def test_grading_and_prediction_do_not_broadcast_tables(spark, tmp_path, monkeypatch):
    attempts = [
        {"id": n, "user_id": n % 2, "question_id": 1, "score": 2, "created_at": day}
        for n, day in enumerate((datetime(2024, month, 1) for month in (1, 11, 12)), 1)
    ]
    input_dir = write_tables(
        tmp_path, questions=[{"id": 1, "score": 2}], users_questions=attempts
    )
    broadcast_counts = spy_on_saves(
        monkeypatch,
        queries,
        lambda df: count_operator_output_rows(df, "BroadcastExchange"),
    )
    predictions_df = queries.predict_right_answers(spark, input_dir)
    assert [
        *broadcast_counts,
        count_operator_output_rows(predictions_df, "BroadcastExchange"),
    ] == [0, 0]
    prob_by_user = {row.user_id: row.chance for row in predictions_df.collect()}
    assert prob_by_user[1] > prob_by_user[0] > 0.5
