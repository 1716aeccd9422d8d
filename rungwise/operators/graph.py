"""Graph algorithms implemented as iterative joins.

Edges are rows with non-null ``src`` and ``dst``. Each iteration is checkpointed to shared scratch storage for as long
as it is needed, which truncates lineage and limits the cost of a lost executor to one iteration. Adjacency lists are
never collected: high-degree vertices are handled by map-side aggregation and Spark's skew join optimisation.
"""

from functools import reduce

from pyspark.sql import DataFrame

from rungwise.functions.syntax import to_columns
from rungwise.operators.joins import null_safe_join
from rungwise.operators.reshaping import unpivot_sides, with_group_totals
from rungwise.sources.scratch import ScratchTables, materialize

# Once this many BFS levels are stored, the search compacts them and prunes edges from visited vertices.
_MAX_STORED_LEVELS = 8


def _to_undirected_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Drop self-loops and deduplicate edges regardless of direction."""
    pairs = edges.filter(f"{src_col} != {dst_col}")
    return pairs.selectExpr(
        f"least({src_col}, {dst_col}) AS src", f"greatest({src_col}, {dst_col}) AS dst"
    ).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each vertex's degree and a nearby leader that many of its neighbours will share.

    Each vertex points to its neighbour with the lowest seeded hash. Its leader is either that neighbour or the
    vertex that neighbour points to, whichever hashes lower, so a star of any size contracts in one iteration.
    """
    adjacency = unpivot_sides(
        edges, [], {"vertex": ("src", "dst"), "neighbour": ("dst", "src")}
    )
    pointers = adjacency.groupBy("vertex").agg(
        *to_columns(
            f"min_by(neighbour, xxhash64({seed}, neighbour)) AS near",
            "count(*) AS degree",
        )
    )
    second_hop = pointers.selectExpr("vertex AS near", "near AS far")
    return null_safe_join(pointers, second_hop, ["near"]).selectExpr(
        "vertex",
        f"if(xxhash64({seed}, near) < xxhash64({seed}, far), near, far) AS leader",
        "degree",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``vertex`` with its ``degree``, ``component`` (minimum vertex) and component size.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): vertices that choose the same leader are
    merged until no edges remain. Each iteration removes a constant fraction of the vertices in expectation, so
    even a long chain takes a logarithmic number of iterations on a shrinking graph.
    """
    with ScratchTables(edges.sparkSession) as scratch:
        leader_maps: list[DataFrame] = []
        remaining = scratch.store(_to_undirected_edges(edges, "src", "dst"), "edges")
        while not leader_maps or not remaining.isEmpty():
            leaders = scratch.store(
                _choose_leaders(remaining, seed=len(leader_maps)), "leaders"
            )
            leader_maps.append(leaders)
            for endpoint in ("src", "dst"):
                remaining = remaining.join(
                    leaders.selectExpr(
                        f"vertex AS {endpoint}", f"leader AS {endpoint}_leader"
                    ),
                    endpoint,
                )
            remaining = scratch.store(
                _to_undirected_edges(remaining, "src_leader", "dst_leader"), "edges"
            )
            scratch.keep_only(remaining, *leader_maps)

        # Compose the mappings in reverse, so each is joined once and only with its smaller successor.
        merged = leader_maps.pop()
        for leaders in reversed(leader_maps):
            final_leaders = merged.selectExpr(
                "vertex AS leader", "leader AS last_leader"
            )
            merged = leaders.join(final_leaders, "leader", "left").selectExpr(
                "vertex", "coalesce(last_leader, leader) AS leader", "degree"
            )
        merged = materialize(merged, "components")
    agg_exprs = ["min(vertex) AS component", "count(*) AS component_size"]
    return with_group_totals(merged, ["leader"], agg_exprs).drop("leader")


def find_nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each ``vertex`` with its nearest ``target`` along directed edges and the distance in ``hops``.

    Ties go to the smallest target, and both columns are null if no target is reachable. Runs a multi-source
    breadth-first search backwards from the targets, one level per iteration, with no depth limit. ``edges`` is
    read in every iteration and should be materialized.
    """
    with ScratchTables(edges.sparkSession) as scratch:
        frontier = scratch.store(
            targets.selectExpr("vertex", "0 AS hops", "vertex AS target").distinct(),
            "frontier",
        )
        levels, active_edges = [frontier], edges
        while True:
            reached = (
                active_edges.join(frontier.withColumnRenamed("vertex", "dst"), "dst")
                .groupBy(*to_columns("src AS vertex"))
                .agg(*to_columns("min(hops) + 1 AS hops", "min(target) AS target"))
            )
            visited = reduce(DataFrame.unionByName, levels)
            frontier = scratch.store(
                reached.join(visited, "vertex", "left_anti"), "frontier"
            )
            if frontier.isEmpty():
                vertices = edges.selectExpr(
                    "explode(array(src, dst)) AS vertex"
                ).distinct()
                return vertices.join(
                    materialize(visited, "distances"), "vertex", "left"
                )
            if len(levels) >= _MAX_STORED_LEVELS:
                levels = [scratch.store(visited, "settled")]
                unvisited_edges = active_edges.join(
                    levels[0].withColumnRenamed("vertex", "src"), "src", "left_anti"
                )
                active_edges = scratch.store(unvisited_edges, "edges")
            levels.append(frontier)
            scratch.keep_only(active_edges, *levels)
