"""Test the models against brute-force reference fits and held-out outcomes, and check for data leakage."""

import logging
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from rungwise import duckdb_sql
from rungwise.plans.models import (
    account_links,
    churn,
    logistic,
    match_winner,
    queries,
    race_advantage,
    strength,
)
from rungwise.plans.silver import ladder, pro
from rungwise.plans.silver import queries as silver
from rungwise.sources import feeds
from rungwise.sources.archive import SCHEMAS, read_table
from tests.building import (
    day,
    make_delivery,
    make_documents,
    make_fetch,
    make_fetches,
    noon,
    make_pro_match,
    make_participant,
    table,
    team,
)
from tests.comparing import sorted_rows, run_sql

pytestmark = pytest.mark.usefixtures("spark")

RATINGS_SCHEMA = """period_id INT, player_id BIGINT, player_tag STRING, race STRING, rating DOUBLE,
    rating_vt DOUBLE, rating_vz DOUBLE, rating_vp DOUBLE"""


def sigmoid(x):
    return 1 / (1 + np.exp(-x))


def make_pro_matches(records):
    return pro.fct_pro_match(make_documents(make_delivery(feeds.PRO_MATCHES, records)))


def pairwise_auc(scores, labels) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def assert_strengths_match_reference(fitted, results):
    """Assert that ``fitted`` matches a dense Bradley-Terry fit of (winner, loser) ``results`` by Newton's method."""
    players = sorted({player for result in results for player in result})
    wins = np.zeros((len(players), len(players)))
    for winner, loser in results:
        wins[players.index(winner), players.index(loser)] += 1
    games = wins + wins.T
    log_strength = np.zeros(len(players))
    for _ in range(60):
        win_prob = sigmoid(log_strength[:, None] - log_strength)
        prior_prob = sigmoid(log_strength)
        weight = games * win_prob * (1 - win_prob)
        hessian = np.diag(weight.sum(1) + 2 * prior_prob * (1 - prior_prob)) - weight
        log_strength += (
            np.linalg.solve(
                hessian, wins.sum(1) + 1 - 2 * prior_prob - (games * win_prob).sum(1)
            )
            / 2
        )
    actual = sorted_rows(fitted)
    assert [row[:3] for row in actual] == list(zip(players, games.sum(1), wins.sum(1)))
    assert [row[3] for row in actual] == pytest.approx(np.exp(log_strength), rel=0.01)


def test_strength_fit_matches_reference_on_archive(spark, archive):
    matches = run_sql(duckdb_sql.statement("fct_pro_match"), archive)
    wins = [
        row[:2]
        for row in sorted_rows(matches, "player_id", "opponent_id", "is_win")
        if row[2] and None not in row
    ]
    assert_strengths_match_reference(
        queries.pro_strength_fit(spark, archive), [(a, b) for a, b in wins if a != b]
    )


def test_strength_fit_handles_unbeaten_player_isolated_pair_and_chain():
    results = (
        [(1, 2)] * 200 + [(3, 4)] * 70 + [(4, 3)] * 30 + [(5, 6), (6, 7), (7, 8)] * 4
    )
    records = [make_pro_match(n, players=result) for n, result in enumerate(results)]
    records += [
        make_pro_match(-1, (1, 1), players=(1, 9)),
        make_pro_match(-2, players=(9, 9)),
        make_pro_match(-3, players=(9, None)),
    ]
    assert_strengths_match_reference(
        strength.pro_strength_fit(make_pro_matches(records)), results
    )


def assert_penalised_optimum(fitted, duels):
    """Assert that the fit is the unique optimum: the gradient of the penalised loss over individual duels is zero."""
    valid_duels = [duel for duel in duels if None not in duel]
    assert sum(row[2] for row in fitted) == len(valid_duels)
    for month, matchup, games, raw_winrate, adjusted_winrate, odds_ratio in fitted:
        group = [
            duel[2:]
            for duel in valid_duels
            if (duel[0].date().replace(day=1), duel[1]) == (month, matchup)
        ]
        won, lead = np.array(group).T
        intercept = np.log(adjusted_winrate / (1 - adjusted_winrate))
        slope = np.log(odds_ratio)
        residual = sigmoid(intercept + slope * lead / 100) - won
        assert (games, raw_winrate) == (len(group), pytest.approx(won.mean()))
        assert [
            residual.sum() + intercept,
            residual @ lead / 100 + slope,
        ] == pytest.approx([0, 0], abs=1e-7)


def test_skill_adjusted_balance_converges_on_archive(spark, archive):
    duels = sorted_rows(
        run_sql(duckdb_sql.statement("duels"), archive),
        "match_ts",
        "matchup",
        "won",
        "rating_lead",
    )
    assert_penalised_optimum(
        sorted_rows(queries.skill_adjusted_balance(spark, archive)), duels
    )


def test_skill_adjusted_balance_converges_with_one_duel_or_perfect_separation():
    duels = [
        (noon(0), "PvT", True, 0),
        (None, "PvT", True, 5),
        (noon(0), "PvT", False, None),
    ]
    duels += [(noon(0), "TvZ", lead > 0, lead) for lead in range(-6000, 6000, 70)]
    duels_df = table(
        "match_ts TIMESTAMP, matchup STRING, won BOOLEAN, rating_lead BIGINT", duels
    )
    assert_penalised_optimum(
        sorted_rows(race_advantage.skill_adjusted_balance(duels_df)), duels
    )


def test_win_model_beats_random_baseline_on_holdout(spark, archive, caplog):
    caplog.set_level(logging.INFO, "rungwise")
    predictions = sorted_rows(queries.pro_win_model(spark, archive))
    holdout_sql = f"""FROM ({duckdb_sql.statement("fct_pro_match")})
        WHERE side = 'a' AND match_date >= '2025-06-01' AND score != opponent_score"""
    assert [row[:2] for row in predictions] == sorted_rows(
        run_sql(holdout_sql, archive), "match_id", "is_win"
    )
    assert all(0 < win_prob < 1 for *_, win_prob in predictions)
    log_loss = -np.mean(
        [np.log(win_prob if won else 1 - win_prob) for _, won, win_prob in predictions]
    )
    assert log_loss < 0.67
    assert caplog.records[-1].args[-1] == pytest.approx(log_loss)


def test_win_model_does_not_leak_future_results_or_ratings(spark, data_root):
    cutoff = date(2025, 6, 1)
    data_dir = str(data_root / "sf0.001")
    matches = silver.fct_pro_match(spark, data_dir)
    ratings = silver.fct_pro_rating(spark, data_dir)
    last_period = matches.agg(F.max("period_id")).first()[0]
    flipped_matches = matches.withColumn(
        "is_win", F.expr(f"is_win != (match_date >= DATE '{cutoff}')")
    )
    negated_ratings = ratings.withColumn(
        "rating", F.expr(f"if(period_id >= {last_period}, -rating, rating)")
    )
    baseline, perturbed = (
        sorted_rows(
            match_winner.pro_win_model(*inputs, cutoff), "match_id", "a_win_probability"
        )
        for inputs in ((matches, ratings), (flipped_matches, negated_ratings))
    )
    assert dict(perturbed) == pytest.approx(dict(baseline), abs=1e-6)


def test_win_model_predicts_even_odds_without_training_data():
    matches = make_pro_matches([make_pro_match(1, players=(None, 2))])
    assert sorted_rows(
        match_winner.pro_win_model(matches, table(RATINGS_SCHEMA, []), day(0))
    ) == [(1, True, 0.5)]


def test_area_under_roc_counts_ties_as_half():
    rows = [(0.1, False), (0.5, False), (0.5, True), (0.9, True), (0.2, True)]
    actual = logistic.area_under_roc(
        table("score DOUBLE, outcome BOOLEAN", rows), "score", "outcome"
    )
    assert actual == pytest.approx(pairwise_auc(*zip(*rows)))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_churn_model_auc_is_comparable_to_idle_time_baseline(spark, data_root, size):
    scoring_date = date(2025, 6, 3)
    data_dir = str(data_root / size)
    reference_sql = f"""SELECT character_id, (sum(games_delta) FILTER (age > 0))::BIGINT AS games, min(age) > 0 AS gone,
            min(age) FILTER (age > 0) AS idle
        FROM (SELECT *, DATE '{scoring_date}' - snapshot_date AS age
              FROM ({duckdb_sql.statement("fct_ladder_team_snapshot")}))
        WHERE games_delta > 0 AND race IS NOT NULL AND character_id IS NOT NULL AND age BETWEEN -27 AND 28
        GROUP BY character_id HAVING games > 0"""
    expected = sorted_rows(run_sql(reference_sql, data_dir))
    predictions = sorted_rows(queries.churn_model(spark, data_dir))
    assert [row[:3] for row in predictions] == [row[:3] for row in expected]
    churned = [row[2] for row in predictions]
    baseline_auc = pairwise_auc([row[3] for row in expected], churned)
    assert pairwise_auc([row[3] for row in predictions], churned) >= baseline_auc - 0.05


def test_churn_model_does_not_leak_future_snapshots(spark, data_root):
    scoring_date = date(2025, 6, 3)
    snapshots = silver.fct_ladder_team_snapshot(spark, str(data_root / "sf0.01"))
    with_future, without_future = (
        sorted_rows(
            churn.churn_model(df, scoring_date), "character_id", "churn_probability"
        )
        for df in (snapshots, snapshots.filter(F.col("snapshot_date") < scoring_date))
    )
    assert dict(without_future) == pytest.approx(dict(with_future), abs=1e-6)


def test_unlabelled_pro_accounts_are_linked_by_each_signal_type():
    """Each of 24 synthetic pros has a labelled character and an unlabelled one identifiable by a single signal."""
    rng = random.Random(1)
    deliveries, profiles, matches = [], [], []

    def random_name() -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8))

    def add_snapshot(
        character, name, pro_id=None, nickname=None, snapshot_ts=noon(5), **overrides
    ):
        member = {
            "character": {"id": character, "name": f"{name}#1"},
            "proId": pro_id,
            "proNickname": nickname,
        }
        record = team(
            character,
            character=character,
            members=[member],
            rating=rng.randrange(5500, 5900),
        )
        deliveries.append(make_delivery(feeds.TEAMS, [record | overrides], snapshot_ts))

    def add_match(*participants):
        matches.append(make_fetch(len(matches), *participants))

    nicknames = [random_name() for _ in range(24)]
    for owner_id, nickname in enumerate(nicknames):
        labelled_id = 100 + owner_id
        unlabelled_id = 200 + owner_id
        signal_type = owner_id % 5
        add_snapshot(labelled_id, random_name(), owner_id, nickname)
        add_snapshot(
            unlabelled_id, f"xX{nickname.upper()}" if signal_type == 0 else "lIlIlIlI"
        )
        if signal_type == 1:
            add_snapshot(
                unlabelled_id,
                "lIlIlIlI",
                owner_id,
                nickname,
                noon(5) - timedelta(days=3),
            )
        for character in (labelled_id, unlabelled_id):
            profiles.append(
                (
                    character,
                    None,
                    "EU",
                    f"Tag#{owner_id if signal_type == 2 else character}",
                    0,
                    0,
                    noon(0),
                )
            )
            add_match(
                make_participant(character, pro=nickname if signal_type == 3 else None),
                make_participant(999),
            )
            for opponent in range(4 if signal_type == 4 else 0):
                add_match(
                    make_participant(character),
                    make_participant(1000 + 10 * owner_id + opponent),
                )
    add_snapshot(300, nicknames[0])
    add_snapshot(301, f"xX{nicknames[1]}", rating=3000)
    add_snapshot(302, f"xX{nicknames[2]}")
    add_match(make_participant(302), make_participant(102))

    links = account_links.link_unlabelled_pro_accounts(
        ladder.fct_ladder_team_snapshot(make_documents(*deliveries)),
        table(RATINGS_SCHEMA, []),
        table(SCHEMAS["ladder_characters"], profiles),
        make_fetches(*matches),
    )
    actual = dict(sorted_rows(links, "character_id", "pro_id"))
    assert [actual[200 + owner_id] for owner_id in range(24)] == list(range(24))
    # 300 already uses a pro's nickname, 301 is rated too low, and 302 has played against the pro its name matches.
    assert set(actual) - set(range(200, 224)) == {302}
    assert actual[302] is None


def test_account_linking_beats_battle_tag_baseline_on_holdout(spark, data_root):
    """Mask the links the ladder service added from June onwards and use them as ground truth for the predictions."""
    data_dir = str(data_root / "sf0.1")
    snapshots = ladder.fct_ladder_team_snapshot(
        read_table(spark, data_dir, "scene_teams")
    )
    linked_before = "bool_or(pro_id IS NOT NULL AND snapshot_date < '2025-06-01') OVER (PARTITION BY character_id)"
    masked_columns = {
        name: F.expr(f"if({linked_before}, {name}, NULL)")
        for name in ("pro_id", "pro_nickname")
    }
    masked_snapshots = snapshots.withColumns(masked_columns)
    profiles = read_table(spark, data_dir, "scene_characters")
    without_teams = F.transform(
        "participants", lambda p: p.withField("team", F.when(F.lit(False), p.team))
    )
    matches = read_table(spark, data_dir, "scene_matches").withColumn(
        "participants", without_teams
    )
    links = account_links.link_unlabelled_pro_accounts(
        masked_snapshots, table(RATINGS_SCHEMA, []), profiles, matches
    )

    predicted_links = dict(sorted_rows(links, "character_id", "pro_id"))
    known_links, true_links = (
        dict(sorted_rows(ladder.dim_character(df), "character_id", "pro_id"))
        for df in (masked_snapshots, snapshots)
    )
    tags = sorted_rows(
        profiles.filter("battle_tag != ''"), "character_id", "battle_tag"
    )
    tag_owners = {
        tag: known_links[character]
        for character, tag in tags
        if known_links.get(character)
    }
    tag_links = {
        character: tag_owners[tag] for character, tag in tags if tag in tag_owners
    }
    holdout = [character for character in predicted_links if true_links[character]]

    def precision_and_recall(predictions):
        true_positives = sum(
            predictions.get(character) == true_links[character] for character in holdout
        )
        return true_positives / sum(
            predictions.get(character) is not None for character in holdout
        ), true_positives / len(holdout)

    (precision, recall), (_, tag_recall) = precision_and_recall(
        predicted_links
    ), precision_and_recall(tag_links)
    assert len(holdout) > 300 and precision > 0.8 and recall > 2.5 * tag_recall


def test_model_quality_returns_evaluation_metrics(spark, data_root):
    churn_row, win_row = sorted_rows(
        queries.model_quality(spark, str(data_root / "sf0.01"))
    )
    assert churn_row[1] == "area_under_roc" and 1 >= churn_row[2] > churn_row[3]
    assert win_row[1] == "log_loss" and 0 < win_row[2] < win_row[3]
