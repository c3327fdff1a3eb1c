"""Joint estimation of ability and difficulty using a Rasch model with a standard normal prior.

A user of ability `a` answers a question of difficulty `d` correctly with probability
`1 / (1 + exp(d - a))`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    signum,
)

from logweave.operators.grid import GridPartitioner
from logweave.operators.skew import shuffled_lookup
from logweave.parallel import run_concurrently
from logweave.sources.scratch import MaterializedFrame, save

# Questions are parameterized by easiness (negated difficulty), so both sides share one update rule.
_OTHER_SIDE = {"user_id": "question_id", "question_id": "user_id"}
_GIVE_UP_AFTER = 2_000


@dataclass(frozen=True)
class AbilityModel:
    """User and question tables keyed by `id`, with `attempts`, `right_attempts` and `estimate`."""

    abilities: DataFrame
    difficulties: DataFrame

    def predict(self, attempts: DataFrame) -> DataFrame:
        """Add `chance`, the probability of a correct answer.

        Unseen users and questions are treated as average.
        """
        abilities = self.abilities.selectExpr("id AS user_id", "estimate AS _ability")
        difficulties = self.difficulties.selectExpr(
            "id AS question_id", "estimate AS _difficulty"
        )
        joined = shuffled_lookup(attempts, abilities, "user_id", "left")
        joined = shuffled_lookup(joined, difficulties, "question_id", "left")
        logit = expr("coalesce(_ability, 0) - coalesce(_difficulty, 0)")
        return joined.select(*attempts.columns, _logistic(logit).alias("chance"))


def fit_abilities(graded_attempts: DataFrame, tolerance: float = 0.04) -> AbilityModel:
    """Fit the model to attempts with `user_id`, `question_id` and `is_right` columns.

    Newton steps alternate between users and questions. The prior makes the Hessian diagonally
    dominant by 1, so the largest absolute gradient bounds every estimate's distance from the
    optimum. Fitting stops once that gradient is within `tolerance`.
    """
    pairs = save(
        graded_attempts.groupBy(*_OTHER_SIDE).agg(
            expr("count(*) AS attempts"), expr("count_if(is_right) AS right_attempts")
        ),
        **{key: approx_count_distinct(key) for key in _OTHER_SIDE},
    )
    num_ids = sum(pairs.metrics[key] for key in _OTHER_SIDE)
    grid = GridPartitioner.sized(
        graded_attempts.sparkSession, tuple(_OTHER_SIDE), pairs.count, num_ids
    )
    with grid.holding(pairs.rows) as partitioned_pairs:
        users, questions = _fit_until_converged(grid, partitioned_pairs, tolerance)
    pairs.discard()

    shift = _centering_shift(users, questions)
    return AbilityModel(
        _select_estimates(users, 1, shift), _select_estimates(questions, -1, -shift)
    )


def _fit_until_converged(
    grid: GridPartitioner, pairs: DataFrame, tolerance: float
) -> list[MaterializedFrame]:
    initial_params = run_concurrently(
        pairs.sparkSession, partial(_initialize_params, grid, pairs), _OTHER_SIDE
    )
    params_by_key = dict(zip(_OTHER_SIDE, initial_params))
    for key in islice(cycle(_OTHER_SIDE), _GIVE_UP_AFTER):
        current, other = params_by_key[key], params_by_key[_OTHER_SIDE[key]]
        updated = _newton_step(grid, pairs, key, current, other)
        if all(
            (params.metrics["slope"] or 0) <= tolerance for params in (updated, other)
        ):
            updated.discard()
            return list(params_by_key.values())
        params_by_key[key] = updated
        current.discard()
    raise ArithmeticError(f"the fit did not settle in {_GIVE_UP_AFTER} steps")


def _logistic(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def _materialize_params(rows: DataFrame) -> MaterializedFrame:
    return save(
        rows,
        total=F.sum("value"),
        slope=F.max(F.abs("slope")),
        curvature=avg("curvature"),
    )


def _initialize_params(
    grid: GridPartitioner, pairs: DataFrame, key: str
) -> MaterializedFrame:
    """Initialize each id to its log odds of a correct answer, shrunk towards the prior mean, 0."""
    totals = pairs.groupBy(col(key).alias("id")).agg(
        expr("sum(attempts) AS attempts"),
        expr("sum(right_attempts) AS right_attempts"),
        grid.reach(key),
    )
    return _materialize_params(
        totals.selectExpr(
            "*",
            "ln((right_attempts + 2) / (attempts - right_attempts + 2)) AS value",
            "CAST('infinity' AS DOUBLE) AS slope",
            "1D AS curvature",
        )
    )


def _centering_shift(current: MaterializedFrame, other: MaterializedFrame) -> float:
    """Return the shift to add to `current` and subtract from `other` to minimize the prior penalty.

    The shift leaves all predicted probabilities unchanged.
    """
    difference = (other.metrics["total"] or 0.0) - (current.metrics["total"] or 0.0)
    return difference / max(current.count + other.count, 1)


def _newton_step(
    grid: GridPartitioner,
    pairs: DataFrame,
    key: str,
    current: MaterializedFrame,
    other: MaterializedFrame,
) -> MaterializedFrame:
    """Apply a Newton step to one side's parameters, as if both sides had been centered first."""
    joined = pairs
    for join_key, params, value_column in (
        (_OTHER_SIDE[key], other, "against"),
        (key, current, "value"),
    ):
        values = params.rows.select("id", "value", "reach").toDF(
            join_key, value_column, "reach"
        )
        joined = grid.attach(joined, values, join_key)
    shift = _centering_shift(current, other)
    derivatives = (
        joined.withColumn("chance", _logistic(expr("value + against")))
        .groupBy(col(key).alias("id"), "value")
        .agg(
            expr("sum(attempts) AS attempts"),
            expr("sum(right_attempts) AS right_attempts"),
            (expr("sum(attempts * chance - right_attempts) + value") + shift).alias(
                "slope"
            ),
            expr("sum(attempts * chance * (1 - chance)) + 1 AS curvature"),
            grid.reach(key),
        )
    )
    step_size = _safeguarded_step(
        expr("abs(slope) / curvature"), _relaxation_factor(current, other)
    )
    return _materialize_params(
        derivatives.withColumn("value", col("value") - signum("slope") * step_size)
    )


def _relaxation_factor(*param_tables: MaterializedFrame) -> float:
    """Estimate the successive over-relaxation (SOR) factor from the prior's relative weight."""
    coupling = math.prod(
        1 - 1 / (params.metrics["curvature"] or 1.0) for params in param_tables
    )
    return 2 / (1 + math.sqrt(1 - coupling))


def _safeguarded_step(step_size: Column, relaxation: float) -> Column:
    """Over-relax a Newton step, capping its size so that the loss is guaranteed to decrease."""
    max_relaxed_step = min(1.0, 4 / relaxation - 2)
    return greatest(
        least(step_size, lit(1.0)), least(step_size * relaxation, lit(max_relaxed_step))
    )


def _select_estimates(params: MaterializedFrame, sign: int, shift: float) -> DataFrame:
    estimate = (sign * (col("value") + shift)).alias("estimate")
    return params.rows.select("id", "attempts", "right_attempts", estimate)
