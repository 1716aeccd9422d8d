"""Win rates, confidence intervals and significance tests. Undefined results are null."""

# The z-score for 95% confidence, and its square rounded to two decimals to match the published bounds.
Z = 1.96
Z_SQUARED = 3.84


def _root(value: str) -> str:
    """Return the square root, or null for negative input, which can occur when wins exceed games."""
    return f"nanvl(sqrt({value}), NULL)"


def winrate(wins: str, games: str) -> str:
    return f"if(({games}) > 0, ({wins}) / ({games}), NULL)"


def _wilson_bound(wins: str, games: str, sign: str) -> str:
    """Compute one Wilson score bound from counts, adding half of z squared to both wins and losses."""
    w, n = f"double({wins})", f"double({games})"
    deviation = _root(f"{w} * ({n} - {w}) / {n} + {Z_SQUARED / 4}D")
    return f"if({n} > 0, ({w} + {Z_SQUARED / 2}D {sign} {Z}D * {deviation}) / ({n} + {Z_SQUARED}D), NULL)"


def wilson_low(wins: str, games: str) -> str:
    """Return the lower bound of the 95% score interval (Wilson, 1927). Not clamped, so it can be slightly below 0."""
    return _wilson_bound(wins, games, "-")


def wilson_high(wins: str, games: str) -> str:
    """Return the upper bound of the 95% Wilson score interval. Not clamped, so it can be slightly above 1."""
    return _wilson_bound(wins, games, "+")


def winrate_with_interval(wins: str, games: str, suffix: str = "") -> list[str]:
    """Return select expressions for ``winrate``, ``ci_low`` and ``ci_high``, with ``suffix`` appended to each alias."""
    return [
        f"{winrate(wins, games)} AS winrate{suffix}",
        f"{wilson_low(wins, games)} AS ci_low{suffix}",
        f"{wilson_high(wins, games)} AS ci_high{suffix}",
    ]


def prop_diff_significant(wins_a: str, games_a: str, wins_b: str, games_b: str) -> str:
    """Test whether two win rates differ at the 5% significance level, using a pooled two-proportion z-test."""
    n_a = f"double({games_a})"
    n_b = f"double({games_b})"
    pooled = f"((double({wins_a}) + ({wins_b})) / ({n_a} + {n_b}))"
    standard_error = _root(f"{pooled} * (1 - {pooled}) * (1 / {n_a} + 1 / {n_b})")
    abs_diff = f"abs(({wins_b}) / {n_b} - ({wins_a}) / {n_a})"
    return f"if({n_a} > 0 AND {n_b} > 0, {abs_diff} > {Z}D * {standard_error}, NULL)"


def to_percent(fraction: str) -> str:
    """Convert a fraction to a percentage with one decimal, rounding half away from zero."""
    return f"round(100 * ({fraction}), 1)"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if(abs({number}) < double('inf'), {number}, NULL)"
