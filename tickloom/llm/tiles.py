"""Verify near-duplicate candidates within each group, using tasks of bounded size.

Each group has a core component, whose members are already known to be connected, and non-core
members (outsiders). Both are hash-partitioned into blocks, and a tile is a pair of blocks. Core
blocks are never paired with each other, so the cost of a large group of near-duplicates is linear
in its size. Each tile emits a spanning forest of its matches rather than every matching pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tickloom.llm.shingles import compute_jaccard_adjacency
from tickloom.operators.joins import join_lookup
from tickloom.storage.scratch import materialize

BLOCK_BYTES = 2 << 20
_SMALL_BLOCKS_PER_BLOCK = 16
_TARGET_BLOCK_COUNT = 16
# Minimum size counted per text, which limits a block to about a thousand texts.
_MIN_TEXT_BYTES = 2 << 10


def confirmed_links(
    members: DataFrame,
    width: int,
    min_percent: int,
    block_bytes: int,
    among_outsiders: bool,
) -> DataFrame:
    """Return edges ``(a, b)`` between components connected by a chain of verified Jaccard matches.

    ``members`` has columns ``(group, id, component, text)``. Every non-core member is compared with
    the whole core, which is the component whose id equals the group id. With ``among_outsiders``,
    non-core members are also compared with each other, and the core is the largest component.
    """
    cost = expr(f"sum(greatest(octet_length(text), {_MIN_TEXT_BYTES})) AS cost")
    component_stats = members.groupBy("group", "component").agg(
        cost, count("*").alias("n")
    )
    core_priority = "cost" if among_outsiders else "component = group"
    group_stats = component_stats.groupBy("group").agg(
        expr(f"max(struct({core_priority} AS merit, component, cost, n)) AS best"),
        F.sum("cost").alias("cost"),
        F.sum("n").alias("n"),
    )
    # Each text is replicated to one tile per block it is compared with. Blocks therefore start
    # small, for parallelism, and grow only once the group reaches the target block count.
    target_size = (
        f"least(cost - best.cost, cost / {_TARGET_BLOCK_COUNT})"
        if among_outsiders
        else 0
    )
    block_size = f"least(greatest({target_size}, {block_bytes // _SMALL_BLOCKS_PER_BLOCK}), {block_bytes})"
    block_layout = group_stats.filter("n > best.n").selectExpr(
        "group",
        "best.component AS core",
        f"int(least(ceil((cost - best.cost) / {block_size}), n - best.n)) AS n_outside",
        f"int(least(ceil(best.cost / {block_size}), best.n)) AS n_core",
    )
    first_partner_block = "0" if among_outsiders else "n_outside"
    block_assignments = join_lookup(members, block_layout, ["group"]).selectExpr(
        "group",
        "component",
        "text",
        """if(component = core, n_outside + pmod(xxhash64(id, text), n_core),
            pmod(xxhash64(id, text), n_outside)) AS block""",
        f"""explode(if(component = core, sequence(0, n_outside - 1),
            sequence({first_partner_block}, n_outside + n_core - 1))) AS partner""",
    )
    tiles = block_assignments.filter("block != partner").selectExpr(
        "xxhash64(group, least(block, partner), greatest(block, partner)) AS tile",
        "component",
        "text",
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        adjacency = compute_jaccard_adjacency(tile["text"], width, min_percent)
        return _build_spanning_forest(adjacency, tile["component"].to_numpy())

    return materialize(
        tiles.groupBy("tile").applyInArrow(find_tile_edges, "a bigint, b bigint")
    )


def _build_spanning_forest(adjacency: np.ndarray, node_ids: np.ndarray) -> pa.Table:
    """Return an edge from each node id to the smallest id reachable from it, omitting self-loops."""
    roots = node_ids.copy()
    unvisited = np.ones(len(node_ids), dtype=bool)
    for seed in np.argsort(node_ids):
        frontier = np.flatnonzero(unvisited[seed : seed + 1]) + seed
        while len(frontier):
            roots[frontier], unvisited[frontier] = node_ids[seed], False
            frontier = np.flatnonzero(adjacency[frontier].any(0) & unvisited)
    edges = np.unique(np.stack([node_ids, roots])[:, node_ids != roots], axis=1)
    return pa.table({"a": edges[0], "b": edges[1]})
