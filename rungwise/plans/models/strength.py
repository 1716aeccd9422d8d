"""Bradley-Terry strengths of pro players: ``i`` beats ``j`` with probability ``s_i / (s_i + s_j)``.

As a prior, every player gets one win and one loss against a virtual opponent of strength 1. This fixes the
scale and keeps the strengths of unbeaten players finite.

The fit iterates Newman's update (2023) on the log-strengths with Anderson acceleration (1965), which
converges in a few iterations where the classic algorithm needs hundreds. Strengths stay in a table
throughout: each iteration is a join and an aggregation, and collects only a few sums to the driver.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from rungwise.functions.syntax import array_of, to_columns
from rungwise.operators.joins import null_safe_join
from rungwise.sources.scratch import ScratchTables, materialize

# Number of previous iterations used for Anderson acceleration.
_HISTORY_SIZE = 12


def _win_probability(log_odds: str) -> str:
    return f"(1 / (1 + exp(-({log_odds}))))"


@dataclass(frozen=True)
class _IterationState:
    """The result of one iteration, evaluated at the log-strengths in the ``level`` column.

    For each player, the ``steps`` and ``targets`` arrays hold the proposed updates and the resulting
    log-strengths for this iteration and the retained history, newest first.
    """

    players: DataFrame
    log_likelihood: float
    # Upper bound on any log-strength's distance from the solution. A uniform shift affects only the
    # virtual games, so the shift at which they outweigh every residual brackets the solution.
    error_bound: float
    # Uniform shift at which the latest targets are expected to win half of their virtual games.
    shift: float
    # Inner products of the latest step vector with each step vector in the history.
    overlaps: list[float]


def compute_result_weights(
    pair_records: DataFrame, log_strengths: DataFrame
) -> DataFrame:
    """Sum each player's win and loss residuals and log-likelihood. Both joins allow skewed keys to be split."""
    with_opponent_level = pair_records.join(
        log_strengths.selectExpr("player_id AS opponent_id", "level AS opposition"),
        "opponent_id",
    )
    return (
        null_safe_join(
            with_opponent_level,
            log_strengths.select("player_id", "level"),
            ["player_id"],
        )
        .groupBy("player_id")
        .agg(
            *to_columns(
                f"sum(won * {_win_probability('opposition - level')}) AS surprise_of_wins",
                f"sum(lost * {_win_probability('level - opposition')}) AS surprise_of_losses",
                "-sum(won * log1p(exp(opposition - level))) AS log_likelihood",
            )
        )
    )


def _run_iteration(
    scratch: ScratchTables, pair_records: DataFrame, players: DataFrame, level_expr: str
) -> _IterationState:
    """Run one iteration at the log-strengths given by evaluating ``level_expr`` on ``players``."""
    current = players.selectExpr(
        "player_id", "matches", "wins", "steps", "targets", f"{level_expr} AS level"
    )
    win_term = f"(surprise_of_wins + {_win_probability('-level')})"
    loss_term = f"(surprise_of_losses + {_win_probability('level')})"
    prior_curvature = f"({_win_probability('level')} * {_win_probability('-level')})"
    updated = current.join(
        compute_result_weights(pair_records, current), "player_id"
    ).selectExpr(
        "player_id",
        "matches",
        "wins",
        "level",
        f"slice(array_prepend(steps, ln({win_term}) - ln({loss_term})), 1, {_HISTORY_SIZE}) AS steps",
        f"slice(array_prepend(targets, level + ln({win_term}) - ln({loss_term})), 1, {_HISTORY_SIZE}) AS targets",
        "log_likelihood - log1p(exp(level)) - log1p(exp(-level)) AS log_likelihood",
        f"coalesce(try_divide(abs({win_term} - {loss_term}), 2 * {prior_curvature}), double('inf')) AS error_bound",
    )
    updated = scratch.store(updated, "strengths")
    win_prob = _win_probability("targets[0]")
    stats = updated.selectExpr(
        "coalesce(sum(log_likelihood), 0)",
        "coalesce(max(error_bound), 0)",
        f"greatest(-1, least(1, try_divide(sum(1 - 2 * {win_prob}), sum(2 * {win_prob} * (1 - {win_prob})))))",
        f"array_compact({array_of(f'sum((matches + 2) * steps[0] * get(steps, {lag}))' for lag in range(_HISTORY_SIZE))})",
    )
    return _IterationState(updated, *stats.first())


def _extrapolate_levels(history: list[_IterationState]) -> str:
    """Return SQL for the mix of past targets that minimises the combined step norm. ``history`` is newest first."""
    size = len(history)
    gram = np.zeros((size, size))
    for lag, state in enumerate(history):
        gram[lag, lag:] = gram[lag:, lag] = state.overlaps[: size - lag]
    weights = np.linalg.solve(gram + 1e-10 * np.diag(gram.diagonal()), np.ones(size))
    weights /= weights.sum()
    shift = weights @ [state.shift for state in history]
    weighted_targets = f"zip_with(targets, {array_of(f'{weight}D' for weight in weights)}, (x, weight) -> x * weight)"
    return f"aggregate({weighted_targets}, {shift}D, (total, term) -> total + term)"


def _iterate_until_converged(
    scratch: ScratchTables,
    pair_records: DataFrame,
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    empty_array = "CAST(array() AS ARRAY<DOUBLE>)"
    players = pair_records.groupBy("player_id").agg(
        *to_columns(
            "sum(won + lost) AS matches",
            "sum(won) AS wins",
            f"{empty_array} AS steps",
            f"{empty_array} AS targets",
        )
    )
    history = [
        _run_iteration(
            scratch, pair_records, players, "ln((wins + 1) / (matches - wins + 1))"
        )
    ]
    backtracks = 0
    for _ in range(max_iterations):
        best = history[0]
        if best.error_bound < tolerance:
            return best.players
        scratch.keep_only(pair_records, best.players)
        # Extrapolation can overshoot. Backtrack along the plain step: a small enough fraction always improves the fit.
        level_expr = (
            f"level + {0.5**backtracks}D * steps[0]"
            if backtracks
            else _extrapolate_levels(history)
        )
        candidate = _run_iteration(scratch, pair_records, best.players, level_expr)
        if candidate.log_likelihood >= best.log_likelihood * (1 + 1e-12):
            history = [candidate, *history][:_HISTORY_SIZE]
            backtracks = 0
        else:
            backtracks += 1
    raise RuntimeError(
        f"The strengths have not converged after {max_iterations} passes"
    )


def pro_strength_fit(
    pro_matches: DataFrame, tolerance: float = 0.008, max_iterations: int = 1000
) -> DataFrame:
    """Return each player's decided matches, wins and fitted strength, with error bounded by about ``tolerance``."""
    pair_records = (
        pro_matches.filter("player_id != opponent_id AND score != opponent_score")
        .groupBy("player_id", "opponent_id")
        .agg(*to_columns("count_if(is_win) AS won", "count_if(NOT is_win) AS lost"))
    )
    with ScratchTables(pair_records.sparkSession) as scratch:
        players = _iterate_until_converged(
            scratch,
            scratch.store(pair_records, "pair-records"),
            tolerance,
            max_iterations,
        )
        return materialize(
            players.selectExpr(
                "player_id", "matches", "wins", "exp(level) AS strength"
            ),
            "strengths",
        )
