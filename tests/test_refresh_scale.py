"""Check the shuffle volume of an answered attempts refresh."""

from logweave.plans.upkeep import AnsweredAttempts
from logweave.sources.store import TableStore
from tests.support import rows_shuffled, settings


def test_join_shuffles_each_attempt_answer_and_key_at_most_once(
    spark, tmp_path, monkeypatch
):
    columns = ("sync_id", "id", "user_id", "question_id", "answer_id")
    attempts_df = spark.range(1000).selectExpr(
        *(f"id AS {column}" for column in columns), "1 AS score"
    )
    store = TableStore(spark, str(tmp_path))
    shuffle_counts = {}
    original_stage = store.stage

    def stage_spy(table, df):
        shuffle_counts[table] = rows_shuffled(df)
        return original_stage(table, df)

    monkeypatch.setattr(store, "stage", stage_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        AnsweredAttempts(store).refresh(
            attempts_df, attempts_df.selectExpr("*", "'a' AS writing")
        )
    assert AnsweredAttempts(store).read().count() == 1000
    assert shuffle_counts["answered_attempts"] <= 3 * 1000
