"""Check that the physical plans have the properties the queries need to scale on a large cluster."""

import re

import pytest

from rungwise.catalog import QUERIES
from rungwise.operators.reshaping import with_group_totals
from rungwise.plans.models.strength import compute_result_weights
from rungwise.plans.opponents.page import opponent_table

SINGLE_PLAN_QUERIES = [
    name
    for name, query in QUERIES.items()
    if re.search("silver|gold|serving|opponents|insights", query.__module__)
    and name not in ("opponent_pools", "opponent_hops_to_pro", "lookup_player_page")
]
# These queries may use a single partition: they sort only a few rows per season or patch, or a fixed top N.
BOUNDED_RESULT_QUERIES = {
    "serve_patch_event",
    "list_seasons",
    "patch_impact_matrix",
    "top_rated_pros",
}
DECODER_PLAN_MARKER = "from_json(StructField(body"


@pytest.fixture
def plan_of(capsys, settings):
    """Return a function that captures a DataFrame's physical plan, with automatic broadcast joins disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query(spark, data_root):
    return lambda name: QUERIES[name](spark, str(data_root / "sf0.001"))


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plan_has_no_cartesian_join_broadcast_python_udf_or_repeated_decoding(
    plan_of, query, name
):
    plan = plan_of(query(name))
    assert not re.search("Cartesian|Broadcast|Python|Pandas|Arrow", plan)
    assert plan.count(DECODER_PLAN_MARKER) == len(
        re.findall(r"FileScan.*/raw_\w+\.parquet", plan)
    )
    decoded_feeds = re.findall(r"EqualTo\(endpoint,([\w-]+)\)", plan)
    assert decoded_feeds.count("ratings") <= 1
    assert "SinglePartition" not in plan or name in BOUNDED_RESULT_QUERIES


def test_duplicates_and_old_matches_are_dropped_before_each_shuffle(plan_of, query):
    plan = plan_of(query("recent_opponents"))
    assert (
        plan.count("Exchange")
        == len(re.findall(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan))
        == 2
    )


def test_unused_nested_fields_are_pruned(plan_of, query):
    (read_schema,) = re.findall("ReadSchema: (.*)", plan_of(query("main_team")))
    assert "legacy_uid" in read_schema and not re.search(
        "members|rating|decision", read_schema
    )


def test_season_filter_is_pushed_below_report_decoding(plan_of, query):
    below_decoder = plan_of(
        query("fct_balance_frame").where("season_bnet_id = 35")
    ).split(DECODER_PLAN_MARKER)[1]
    assert ".season = 35" in below_decoder
    assert "EqualTo(endpoint,balance-reports)" in below_decoder


@pytest.fixture
def hot_rows(spark, settings):
    """Return a skewed DataFrame (a third of the rows share one key) and lower the AQE skew thresholds to match."""
    settings(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    return spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id", "string(if(id % 3 = 0, 0, id)) AS key"
    )


def test_group_totals_use_skew_join_for_hot_key(plan_of, hot_rows):
    totals_df = with_group_totals(hot_rows, ["key"], ["count(*) AS size"])
    totals_df.collect()
    assert "skew=true" in plan_of(totals_df)


def test_opponent_table_uses_skew_join_for_frequent_opponent(plan_of, hot_rows):
    metric_exprs = (
        f"1 AS {name}"
        for name in ("faced", "met_order", "wins", "losses", "match_rating")
    )
    opponents_df = hot_rows.selectExpr(
        "id AS character_id",
        "key AS opponent_uid",
        "string(id) AS main_uid",
        *metric_exprs,
    )
    ratings_df = (
        hot_rows.groupBy("key")
        .count()
        .selectExpr("key AS legacy_uid", "array(struct(count AS rating)) AS line")
    )
    result_df = opponent_table(opponents_df, ratings_df)
    result_df.collect()
    assert "skew=true" in plan_of(result_df)


def test_result_weights_use_skew_join_for_most_active_pro(plan_of, hot_rows):
    records_df = hot_rows.selectExpr(
        "bigint(key) AS player_id", "id AS opponent_id", "id AS won", "1 AS lost"
    )
    weights_df = compute_result_weights(
        records_df, hot_rows.selectExpr("id AS player_id", "id / 1e5 AS level")
    )
    weights_df.collect()
    assert re.search(r"skew=true\) \[\S*player_id", plan_of(weights_df))
