import json
import random
import shutil

import pytest

from rungwise import cli, duckdb_sql
from rungwise.jobs import queries
from rungwise.jobs.incremental import (
    BalanceFrameTable,
    ProMatchTable,
    TeamSnapshotTable,
)
from rungwise.jobs.publishing import Dashboard, publish_dashboard
from rungwise.jobs.upkeep import run_maintenance
from rungwise.jobs.warehouse import (
    GOLD_TABLES,
    SILVER_TABLES,
    Warehouse,
    daily_refresh,
    rebuild_silver,
)
from rungwise.plans.catalog import query_warehouse
from rungwise.plans.serving.datasets import SCHEMAS
from rungwise.sources import feeds
from rungwise.sources.archive import read_deliveries, read_documents
from rungwise.sources.landing import LandingZone
from tests.building import (
    utc_timestamp,
    make_balance_report,
    day,
    make_delivery,
    make_documents,
    noon,
    make_pro_match,
    table,
    team,
)
from tests.comparing import assert_same_rows, sorted_rows, run_sql


@pytest.fixture(scope="module")
def site(spark, damaged_archive, tmp_path_factory):
    """Return a directory with a landing zone loaded from the damaged archive and a warehouse refreshed from it."""
    root = tmp_path_factory.mktemp("site")
    LandingZone(spark, f"{root}/landing").land(read_deliveries(spark, damaged_archive))
    cli.main(
        ["refresh", "--landing", f"{root}/landing", "--warehouse", f"{root}/warehouse"],
        spark,
    )
    return root


@pytest.mark.parametrize("name", SILVER_TABLES + GOLD_TABLES)
def test_refreshed_tables_match_reference_sql(spark, site, damaged_archive, name):
    warehouse = Warehouse(spark, f"{site}/warehouse")
    stored_table = (
        warehouse.silver(name) if name in SILVER_TABLES else warehouse.gold(name)
    )
    assert_same_rows(
        stored_table.read(), run_sql(duckdb_sql.statement(name), damaged_archive)
    )


def test_interrupted_refresh_skips_gold_and_completes_on_rerun(
    spark, tmp_path, stop_at_commit
):
    landing = f"{tmp_path}/landing"
    root = f"{tmp_path}/warehouse"
    LandingZone(spark, landing).land(make_documents(make_balance_report([(7, 45, 90)])))
    stop_at_commit(5)
    with pytest.raises(InterruptedError):
        daily_refresh(spark, landing, root)
    assert not any(Warehouse(spark, root).gold(name).exists() for name in GOLD_TABLES)

    warehouse = daily_refresh(spark, landing, root)
    assert sorted_rows(
        warehouse.gold("balance_profile").read(), "matchup", "games"
    ) == [("PvT", 90)]
    bronze_counts = dict(sorted_rows(warehouse.row_counts("bronze")))
    assert bronze_counts == {
        feed.name: int(feed is feeds.BALANCE_REPORTS) for feed in feeds.ALL_FEEDS
    }


@pytest.mark.parametrize(("configured", "used"), [("1g", "33554432"), ("8m", "8m")])
def test_fact_rebuild_caps_split_size_and_writes_without_rebalance(
    spark, tmp_path, settings, shuffles, configured, used
):
    split_size_key = "spark.sql.files.maxPartitionBytes"
    observed_sizes = set()
    settings({split_size_key: configured})
    pages = [
        make_delivery(feeds.TEAMS, [team(1, wins=offset + 1)], noon(offset))
        for offset in (0, 7)
    ]
    documents = make_documents(make_balance_report([(7, 45, 90)]), *pages)

    def load_documents(_feed):
        observed_sizes.add(spark.conf.get(split_size_key))
        return documents

    warehouse = Warehouse(spark, str(tmp_path))
    rebuild_silver(
        warehouse, load_documents, ["fct_balance_frame", "fct_ladder_team_snapshot"]
    )
    assert shuffles and not any("REBALANCE" in shuffle for shuffle in shuffles)
    assert observed_sizes == {used} and spark.conf.get(split_size_key) == configured
    assert sorted_rows(
        warehouse.silver("fct_balance_frame").read(), "wins", "games"
    ) == [(45, 90)]
    assert sorted_rows(
        warehouse.silver("fct_ladder_team_snapshot").read(["2025-04-07"]), "games_delta"
    ) == [(7,)]


def test_publish_replaces_release_only_when_all_datasets_succeed(
    spark, site, damaged_archive, tmp_path
):
    out = str(tmp_path)
    gold = Warehouse(spark, f"{site}/warehouse").tables("gold")
    assert Dashboard(spark, out).dataset("profile").isEmpty()
    publish_dashboard(spark, gold, out, utc_timestamp("2025-07-01"))
    cli.main(
        [
            "publish",
            "--warehouse",
            f"{site}/warehouse",
            "--out",
            out,
            "--generated-at",
            "2025-07-02",
        ],
        spark,
    )
    failing_df = gold["patch_event_study"].filter(
        "raise_error('failing on purpose') IS NULL"
    )
    with pytest.raises(Exception, match="failing on purpose"):
        publish_dashboard(
            spark,
            gold | {"patch_event_study": failing_df},
            out,
            utc_timestamp("2025-07-03"),
        )

    dashboard = Dashboard(spark, out)
    assert dashboard.generated_at == "2025-07-02T00:00:00Z"
    for name in SCHEMAS:
        assert_same_rows(
            dashboard.dataset(name),
            run_sql(duckdb_sql.statement(f"serve_{name}"), damaged_archive),
        )
    meta = json.loads((tmp_path / "meta.json").read_text())
    parts = (
        tmp_path / meta["release"] / "patch_event" / part
        for part in meta["files"]["patch_event"]
    )
    release_times = [
        json.loads(line)["release_ts"]
        for part in parts
        for line in part.read_text().splitlines()
    ]
    assert len(set(release_times)) > 1 and release_times == sorted(release_times)


def test_dashboard_reads_one_json_array_file_per_dataset(spark, tmp_path):
    (tmp_path / "meta.json").write_text('{"generated_at": "2025-01-01T00:00:00Z"}')
    (tmp_path / "profile.json").write_text(
        json.dumps([{"season_bnet_id": "64", "winrate": "0.5"}], indent=2)
    )
    dashboard = Dashboard(spark, str(tmp_path))
    assert sorted_rows(dashboard.dataset("profile"), "season_bnet_id", "winrate") == [
        (64, 0.5)
    ]
    assert sorted_rows(dashboard.inventory().filter("row_count > 0")) == [
        ("profile", 1, 4, "2025-01-01T00:00:00Z")
    ]


def test_cli_backfill_query_and_list(spark, site, damaged_archive, tmp_path, capsys):
    cli.main(
        [
            "backfill",
            "--warehouse",
            f"{site}/warehouse",
            "--table",
            f"{tmp_path}/frames",
        ],
        spark,
    )
    assert "Refreshed seasons: 36" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "patch_releases",
            "--archive",
            damaged_archive,
            "--out",
            f"{tmp_path}/result",
        ],
        spark,
    )
    expected = run_sql(duckdb_sql.statement("patch_releases"), damaged_archive)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result"), expected)
    cli.main(["list"])
    assert "balance_profile" in capsys.readouterr().out


def test_named_queries_require_only_materialized_tables(
    spark, site, damaged_archive, tmp_path
):
    root = tmp_path / "warehouse"
    shutil.copytree(
        site / "warehouse",
        root,
        ignore=shutil.ignore_patterns("bronze", "fct_player_base"),
    )
    files_before = sorted(root.rglob("*"))
    for name in ("tier_placement", "pro_player_profile", "patch_impact_by_skill"):
        cli.main(
            ["query", name, "--warehouse", str(root), "--out", f"{tmp_path}/{name}"],
            spark,
        )
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{name}"),
            run_sql(duckdb_sql.statement(name), damaged_archive),
        )
    assert sorted(root.rglob("*")) == files_before
    expected_errors = {
        "nonsense": "nonsense",
        "main_team": "ladder_matches",
        "player_base_trend": "fct_player_base",
    }
    for name, pattern in expected_errors.items():
        with pytest.raises((ValueError, FileNotFoundError), match=pattern):
            query_warehouse(spark, str(root), name)


def test_standard_reports_have_expected_row_and_null_counts(spark, data_root):
    data_dir = data_root / "sf0.001"
    stats = {
        name: counts
        for name, *counts in sorted_rows(
            queries.query_stored_warehouse(spark, str(data_dir))
        )
    }
    assert (
        set(stats) == set(queries.STANDARD_REPORTS)
        and stats.pop("pro_strength_fit")[0] > 0
    )
    for name, counts in stats.items():
        expected = run_sql(duckdb_sql.statement(name), data_dir)
        assert counts == [
            expected.num_rows,
            sum(column.null_count for column in expected.columns),
        ]


def test_maintenance_preserves_rows_even_if_interrupted(
    spark, site, tmp_path, stop_at_commit
):
    root = f"{tmp_path}/warehouse"
    out = tmp_path / "dashboard"
    landing_zone = LandingZone(spark, f"{tmp_path}/landing")
    bronze = Warehouse(spark, root).bronze
    for offset in range(2):
        landing_zone.land(
            make_documents(make_delivery(feeds.TEAMS, [offset], noon(offset)))
        )
        bronze.load(landing_zone)
        publish_dashboard(
            spark,
            Warehouse(spark, f"{site}/warehouse").tables("gold"),
            str(out),
            noon(offset),
        )
    (out / "releases" / "of-an-earlier-run").mkdir()
    expected = sorted_rows(bronze.store.read())

    stop_at_commit(1)
    with pytest.raises(InterruptedError):
        run_maintenance(spark, root, str(out))
    assert sorted_rows(bronze.store.read()) == expected
    cli.main(["upkeep", "--warehouse", root, "--dashboard", str(out)], spark)
    files = sorted(tmp_path.rglob("*"))
    assert run_maintenance(spark, root, str(out)) == [
        f"{out}/releases/of-an-earlier-run"
    ]
    bronze.load(landing_zone)

    assert (
        sorted(tmp_path.rglob("*")) == files
        and sorted_rows(bronze.store.read()) == expected
    )
    assert len(list(tmp_path.glob("warehouse/bronze/data/**/*.parquet"))) == 1
    assert (
        len(list(out.glob("releases/*"))) == 2
        and not Dashboard(spark, str(out)).dataset("profile").isEmpty()
    )


def test_cli_accepts_search_term_as_of_and_days_options(
    spark, damaged_archive, tmp_path
):
    def run_cli(out, *args):
        cli.main(
            [*args, "--archive", damaged_archive, "--out", f"{tmp_path}/{out}"], spark
        )

    run_cli("hits", "query", "search_characters", "--terms", "qua")
    hits = (
        spark.read.parquet(f"{tmp_path}/hits")
        .filter("term = 'qua'")
        .select("character_id")
    )
    window_args = ["--as-of", "2025-05-20", "--days", "90"]
    run_cli("page", "page", "--term", "qua", *window_args)
    for section, name in {
        "table": "opponent_report",
        "cards": "race_cards",
        "chart": "comparison_series",
    }.items():
        run_cli(name, "query", name, *window_args)
        filtered = spark.read.parquet(f"{tmp_path}/{name}").join(hits, "character_id")
        assert not filtered.isEmpty()
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/page/{section}").select(filtered.columns),
            filtered,
        )
    with pytest.raises(SystemExit):
        run_cli("refused", "query", "dim_season", "--days", "30")


def test_cli_sql_exposes_all_layers_and_registered_functions(spark, site, tmp_path):
    statement = """SELECT
        (SELECT max(payload:id::INT) FROM bronze_pro_periods WHERE payload:id::STRING RLIKE '^[0-9]+$') > 0,
        (SELECT count(*) FROM silver_fct_league_composition WHERE league_name(league_id) = 'MASTER') > 0,
        (SELECT bool_and(ci_low <=> wilson_low(wins, games)) FROM gold_balance_profile)"""
    aliased_statement = f"SELECT * FROM ({statement}) AS checks(bronze, silver, gold)"
    cli.main(
        [
            "sql",
            aliased_statement,
            "--warehouse",
            f"{site}/warehouse",
            "--out",
            f"{tmp_path}/result",
        ],
        spark,
    )
    assert sorted_rows(spark.read.parquet(f"{tmp_path}/result")) == [(True, True, True)]


@pytest.mark.parametrize(
    ("kind", "feed", "rebuilt"),
    [
        (ProMatchTable, feeds.PRO_MATCHES, "fct_pro_match"),
        (TeamSnapshotTable, feeds.TEAMS, "fct_ladder_team_snapshot"),
    ],
)
def test_out_of_order_merges_match_full_rebuild(
    spark, damaged_archive, tmp_path, stop_at_commit, kind, feed, rebuilt
):
    documents = read_documents(spark, damaged_archive, feed)
    batches = [
        documents.filter(f"pmod(hash(file_path), 3) = {bucket}") for bucket in range(3)
    ]
    target_table = kind(spark, str(tmp_path))
    target_table.merge(batches[0])
    stop_at_commit(1)
    with pytest.raises(InterruptedError):
        target_table.merge(batches[1])
    for batch in random.Random(0).sample(batches, 3):
        target_table.merge(batch)
    assert_same_rows(
        target_table.read(), run_sql(duckdb_sql.statement(rebuilt), damaged_archive)
    )


def test_stale_record_does_not_overwrite_match_or_undo_delete(spark, tmp_path):
    matches = ProMatchTable(spark, str(tmp_path))
    matches.merge(
        make_documents(
            make_delivery(
                feeds.PRO_MATCHES, [make_pro_match(n) for n in (1, 2, 3)], noon(0)
            )
        )
    )
    corrections = [
        make_pro_match(1, races="RT"),
        make_pro_match(2, (0, 2)),
        make_pro_match(3),
        make_pro_match(None),
    ]
    matches.merge(
        make_documents(make_delivery(feeds.PRO_MATCHES, corrections, noon(2)))
    )
    matches.merge(
        make_documents(
            make_delivery(
                feeds.PRO_MATCHES, [make_pro_match(1), make_pro_match(2)], noon(1)
            )
        )
    )
    changes = sorted_rows(matches.changes_since(1), "match_id", "action", "score_a")
    assert changes == [(None, "insert", 2), (1, "delete", None), (2, "update", 0)]
    assert matches.changes_since(2).isEmpty()


def test_late_snapshot_recomputes_next_delta_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    def make_team_pages(*daily_wins):
        return make_documents(
            *(
                make_delivery(feeds.TEAMS, [team(1, wins)], noon(offset))
                for offset, wins in daily_wins
            )
        )

    snapshots = TeamSnapshotTable(spark, str(tmp_path))
    snapshots.merge(make_team_pages((0, 10), (28, 30), (35, 31)))
    snapshots.merge(make_team_pages((7, 25)))
    actual = sorted_rows(snapshots.changes_since(1))
    assert actual == [
        (day(0), 0, 0, 1, 10),
        (day(7), 1, 0, 0, 15),
        (day(28), 0, 1, 0, 5),
        (day(35), 0, 0, 1, 1),
    ]
    assert sorted(snapshots.store.partitions_changed_since(1)) == [
        "2025-04-07",
        "2025-04-28",
    ]


def test_backfill_overwrites_only_requested_seasons(spark, tmp_path):
    seasons = table("season_bnet_id INT", [(1,), (3,), (None,)])
    frames = BalanceFrameTable(spark, str(tmp_path))
    initial_documents = make_documents(
        *(make_balance_report([(7, 1, 2)], season=season) for season in (1, 2, 3))
    )
    assert frames.refresh(initial_documents, seasons) == [3]
    frames.refresh(initial_documents, seasons, [1, 2, 9])
    frames.refresh(
        make_documents(make_balance_report([(8, 3, 4)], season=2)), seasons, [2, 2]
    )
    assert sorted_rows(frames.read(), "season_bnet_id", "games", "last_run") == [
        (1, 2, 2),
        (2, 4, 3),
        (3, 2, 1),
    ]
