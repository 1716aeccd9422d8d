"""Graph analyses of the opponent network."""

from pyspark.sql import DataFrame

from rungwise.operators.graph import connected_components, find_nearest_targets
from rungwise.plans.opponents.fetches import get_ranked_matches
from rungwise.sources.scratch import materialize


def opponent_pools(fetches: DataFrame) -> DataFrame:
    """Group characters into pools, the connected components of the ranked match graph.

    A pool's ID is its smallest character ID. Regions appear as large pools, and isolated groups that only
    play each other as small ones.
    """
    edges = get_ranked_matches(fetches).selectExpr(
        "character_a AS src", "character_b AS dst"
    )
    return connected_components(edges).selectExpr(
        "vertex AS character_id",
        "component AS pool_id",
        "component_size AS pool_size",
        "degree AS opponents",
    )


def opponent_hops_to_pro(opponents: DataFrame) -> DataFrame:
    """Find each character's nearest pro and the hop count, treating opponent lists as directed edges.

    A pro is any character with a pro nickname in some opponent list. Both results are null if no pro is reachable.
    """
    edges = opponents.filter("opponent_character_id IS NOT NULL").selectExpr(
        "character_id AS src",
        "opponent_character_id AS dst",
        "pro_nickname IS NOT NULL AS reaches_pro",
    )
    edges = materialize(edges, "jumps")
    pros = edges.filter("reaches_pro").selectExpr("dst AS vertex")
    return find_nearest_targets(edges, pros).selectExpr(
        "vertex AS character_id", "hops", "target AS nearest_pro_character_id"
    )
