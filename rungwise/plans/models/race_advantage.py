"""Estimate each matchup's win rate between equally rated players.

Fits one logistic regression of match outcome on rating lead per month and matchup, with a unit ridge penalty
on both coefficients. MLlib would fit the groups sequentially and leave the intercept unpenalised. Here,
each Newton step is a single aggregation over all groups that returns six sums per group.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from rungwise.functions.syntax import to_columns
from rungwise.functions.utc import month_start, utc_date
from rungwise.sources.scratch import materialize

_GROUP_KEYS = ["month", "matchup"]
_COEFFICIENT_SCHEMA = pa.schema(
    {"month": pa.date32(), "matchup": pa.string(), "a": pa.float64(), "b": pa.float64()}
)
_NEWTON_AGGREGATES = (
    "sum(games * (greatest(z, 0) + log1p(exp(-abs(z)))) - wins * z) AS loss",
    "array(sum(games * p - wins), sum((games * p - wins) * x)) AS gradient",
    "array(array(sum(weight), sum(weight * x)), array(sum(weight * x), sum(weight * x * x))) AS curvature",
)
# Newton's method converges quadratically, so after a step this small the next is within rounding error.
_STEP_TOLERANCE = 1e-6
_MAX_ITERATIONS = 200


@dataclass
class _NewtonState:
    """Optimizer state for one group: the best coefficients so far and the next step to try."""

    best: np.ndarray = field(default_factory=lambda: np.zeros(2))
    step: np.ndarray = field(default_factory=lambda: np.zeros(2))
    loss: float = np.inf

    @property
    def candidate(self) -> np.ndarray:
        return self.best + self.step

    def advance(self, sums: Row) -> None:
        """Accept the candidate and compute the next step from its ``sums``, or halve the step if the loss rose."""
        candidate = self.candidate
        loss = sums.loss + candidate @ candidate / 2
        if loss > self.loss * (1 + 1e-12):
            self.step = self.step / 2
        else:
            self.best, self.loss = candidate, loss
            self.step = -np.linalg.solve(
                sums.curvature + np.eye(2), sums.gradient + candidate
            )


def _collect_newton_sums(lead_counts: DataFrame) -> list[Row]:
    scored = lead_counts.selectExpr(
        "*", "a + b * x AS z", "1 / (1 + exp(-z)) AS p", "games * p * (1 - p) AS weight"
    )
    return scored.groupBy(*_GROUP_KEYS).agg(*to_columns(*_NEWTON_AGGREGATES)).collect()


def _with_fitted_coefficients(lead_counts: DataFrame) -> DataFrame:
    """Add each group's fitted intercept ``a`` and slope ``b``. There are three groups per calendar month."""
    states: dict[tuple, _NewtonState] = {}
    current = lead_counts.selectExpr("*", "0D AS a", "0D AS b")
    for _ in range(_MAX_ITERATIONS):
        for sums in _collect_newton_sums(current):
            states.setdefault((sums.month, sums.matchup), _NewtonState()).advance(sums)
        rows = [
            dict(zip(_COEFFICIENT_SCHEMA.names, (*group, *state.candidate)))
            for group, state in states.items()
        ]
        current = lead_counts.join(
            lead_counts.sparkSession.createDataFrame(
                pa.Table.from_pylist(rows, _COEFFICIENT_SCHEMA)
            ),
            _GROUP_KEYS,
        )
        if all(np.abs(state.step).max() < _STEP_TOLERANCE for state in states.values()):
            return current
    raise RuntimeError(
        f"The coefficients have not converged after {_MAX_ITERATIONS} passes"
    )


def skill_adjusted_balance(duels: DataFrame) -> DataFrame:
    """Return the win rate at equal rating and the odds ratio of a 100-point lead, per month and matchup.

    Rating leads are integers, so the duels are scanned once and pre-aggregated into counts per lead for the fit.
    """
    lead_counts = (
        duels.dropna(subset=["match_ts", "rating_lead"])
        .groupBy(
            *to_columns(
                f"{month_start(utc_date('match_ts'))} AS month",
                "matchup",
                "rating_lead / 100 AS x",
            )
        )
        .agg(*to_columns("count(*) AS games", "count_if(won) AS wins"))
    )
    return (
        _with_fitted_coefficients(materialize(lead_counts, "duels-by-lead"))
        .groupBy(*_GROUP_KEYS)
        .agg(
            *to_columns(
                "sum(games) AS games",
                "sum(wins) / sum(games) AS raw_winrate",
                "1 / (1 + exp(-max(a))) AS adjusted_winrate",
                "exp(max(b)) AS odds_per_100",
            )
        )
    )
