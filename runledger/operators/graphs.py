"""Graph algorithms as iterative joins. Each iteration is written to shared scratch storage."""

import itertools

from pyspark.sql import DataFrame

from runledger.functions.sql import aggregate_by
from runledger.operators.filters import prefilter_by_keys
from runledger.operators.joins import join_many_to_many, join_salted
from runledger.sources.scratch import materialize, scratch_path

# After this many iterations, a search adds shortcut edges whenever the join fits the row budget:
# SHORTCUT_ROWS, or one row per arc per completed iteration, whichever is larger.
STEPS_WITHOUT_SHORTCUTS = 4
SHORTCUT_ROWS = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for ``(node, other)`` edges.

    A component's ID is its smallest node, which is itself omitted from the output. Each iteration
    makes a node's minimum smaller neighbour its parent, redirects the parent edge to the
    grandparent, and redirects every other edge to the parents of its endpoints. The edge count
    never grows, and path lengths halve until every component is a star.
    """
    endpoints = ("least(node, other) AS low", "greatest(node, other) AS high")
    edges = edges.filter("node <> other").selectExpr(*endpoints)
    while True:
        parents = aggregate_by(edges, ["high"], "min(low) AS parent")
        grandparents = parents.selectExpr("high AS low", "parent AS grandparent")
        with_ancestors = join_salted(
            join_salted(edges, parents, ["high"], "low"),
            grandparents,
            ["low"],
            "high",
            "left",
        )
        redirected = with_ancestors.selectExpr(
            "if(low = parent, high, parent) AS node",
            "coalesce(grandparent, low) AS other",
            "low <> parent OR grandparent IS NOT NULL AS has_moved",
        )
        next_edges = aggregate_by(
            redirected.filter("node <> other"), endpoints, "max(has_moved) AS has_moved"
        )
        next_edges = materialize(next_edges, "components")
        edges = next_edges.drop("has_moved")
        if next_edges.filter("has_moved").isEmpty():
            return edges.selectExpr("high AS node", "low AS component")


def shortest_paths_from_origins(edges: DataFrame) -> DataFrame:
    """Compute shortest paths over ``(source, sink)`` edges from every node with in-degree zero.

    Returns ``(origin, node, hops, previous)``, where ``previous`` is the smallest predecessor of
    ``node`` on a shortest path. Chains and trees of any depth are contracted in a logarithmic
    number of iterations. Only *junctions*, the nodes with multiple incoming edges, have to be
    searched.
    """
    arcs = _contract_chains(materialize(edges.distinct(), "links"))
    junction_paths = _relax_paths(arcs.filter("NOT has_one_way_in"))
    tree_arcs = arcs.filter("has_one_way_in")
    return junction_paths.unionByName(_get_direct_paths(tree_arcs)).unionByName(
        _extend_paths(junction_paths, tree_arcs)
    )


def _contract_chains(edges: DataFrame) -> DataFrame:
    """Extend each edge backwards by pointer jumping until its ``anchor`` is an origin or junction."""
    in_degrees = aggregate_by(edges, ["sink"], "count(*) AS ways_in")
    source_in_degrees = in_degrees.selectExpr(
        "sink AS source", "ways_in AS anchor_ways_in"
    )
    with_degrees = join_salted(
        join_salted(edges, in_degrees, ["sink"], "source"),
        source_in_degrees,
        ["source"],
        "sink",
        "left",
    )
    arcs = with_degrees.selectExpr(
        "sink AS node",
        "source AS previous",
        "ways_in = 1 AS has_one_way_in",
        "source AS anchor",
        "coalesce(anchor_ways_in, 0) AS anchor_ways_in",
        "1L AS length",
    )
    prev_pending_count = None
    while True:
        arcs = materialize(arcs, "arcs")
        resolved = arcs.filter("anchor_ways_in <> 1")
        pending = arcs.filter("anchor_ways_in = 1")
        pending_count = pending.count()
        # If no more arcs resolve, the rest are anchored on cycles with no incoming edges.
        if pending_count in (0, prev_pending_count):
            return resolved
        prev_pending_count = pending_count
        incoming = arcs.filter("has_one_way_in").selectExpr(
            "node AS anchor", "struct(anchor, anchor_ways_in, length) AS entry"
        )
        extended = join_salted(
            pending, incoming, ["anchor"], "node, previous"
        ).selectExpr(
            "node",
            "previous",
            "has_one_way_in",
            "entry.anchor",
            "entry.anchor_ways_in",
            "length + entry.length AS length",
        )
        arcs = resolved.unionByName(extended).hint("rebalance")


def _relax_paths(arcs: DataFrame) -> DataFrame:
    """Relax the arcs into junctions until the shortest paths converge.

    Each iteration writes only improved paths, and shuffles only the known paths that it revisits.
    """
    keys = ["origin", "node"]
    shortest_agg = "min(struct(hops, previous))"
    scratch_dir = scratch_path(arcs.sparkSession, "paths")
    candidates = _get_direct_paths(arcs)
    reader = arcs.sparkSession.read.schema(
        f"{candidates.schema.toDDL()}, is_shorter BOOLEAN"
    )
    output_dirs: list[str] = []
    for iteration in itertools.count(1):
        reached = materialize(
            aggregate_by(candidates, keys, f"{shortest_agg} AS new"), "reached"
        )
        known = aggregate_by(
            prefilter_by_keys(reader.parquet(*output_dirs), reached, keys),
            keys,
            f"{shortest_agg} AS old",
        )
        improved = reached.join(known, keys, "left").filter("old IS NULL OR new < old")
        output_dirs.append(f"{scratch_dir}/{iteration}")
        is_shorter = "(new.hops < old.hops) IS NOT FALSE AS is_shorter"
        improved.selectExpr(*keys, "new.*", is_shorter).write.parquet(output_dirs[-1])
        frontier = reader.parquet(output_dirs[-1]).filter("is_shorter")
        if frontier.isEmpty():
            paths = aggregate_by(
                reader.parquet(*output_dirs), keys, f"{shortest_agg} AS path"
            )
            return paths.selectExpr(*keys, "path.*")
        if iteration >= STEPS_WITHOUT_SHORTCUTS:
            arcs = _with_shortcuts(arcs, iteration)
        candidates = _extend_paths(frontier, arcs)


def _with_shortcuts(arcs: DataFrame, iteration: int) -> DataFrame:
    """Add shortcut arcs by path doubling if the row budget allows. Shortest paths are unchanged."""
    original_arcs = arcs
    arcs = arcs.filter("anchor_ways_in > 1")
    endpoints = arcs.selectExpr(
        "stack(2, node, 1D, 0D, anchor, 0D, 1D) AS (node, entering, leaving)"
    )
    degrees = aggregate_by(
        endpoints, ["node"], "sum(entering) AS entering", "sum(leaving) AS leaving"
    )
    row_budget = f"greatest({SHORTCUT_ROWS}, {iteration} * sum(entering))"
    if not degrees.selectExpr(f"sum(entering * leaving) <= {row_budget}").first()[0]:
        return original_arcs
    columns = ("anchor", "anchor_ways_in", "node", "length", "previous")
    incoming = arcs.selectExpr(
        "node AS anchor", "struct(anchor, anchor_ways_in, length) first"
    )
    shortcuts = join_many_to_many(
        arcs, incoming, ["anchor"], "node", "first.anchor"
    ).selectExpr(
        "first.anchor",
        "first.anchor_ways_in",
        "node",
        "first.length + length",
        "previous",
    )
    shortest = aggregate_by(
        arcs.selectExpr(*columns).union(shortcuts).filter("anchor <> node"),
        ["anchor", "anchor_ways_in", "node"],
        "min(struct(length, previous)) AS best",
    )
    return materialize(shortest.selectExpr("* EXCEPT (best)", "best.*"), "shortcuts")


def _get_direct_paths(arcs: DataFrame) -> DataFrame:
    return arcs.filter("anchor_ways_in = 0").selectExpr(
        "anchor AS origin", "node", "int(length) AS hops", "previous"
    )


def _extend_paths(paths: DataFrame, arcs: DataFrame) -> DataFrame:
    endpoints = paths.selectExpr("origin", "node AS anchor", "hops")
    joined = join_many_to_many(
        arcs.filter("anchor_ways_in > 1"),
        endpoints,
        ["anchor"],
        "node, previous",
        "origin",
    )
    return joined.selectExpr("origin", "node", "int(hops + length) AS hops", "previous")
