"""Verify near-duplicate candidates in each LSH bucket exactly, without enumerating all pairs.

Each member is first compared with its bucket's *pivot*: the member with the most neighbours across
all its buckets (``company``), which is usually the text the others derive from. This connects a
group of near-duplicates with one comparison per duplicate. A bucket is *unresolved* if its other
members still span several components. It is split into tiles of bounded size, where members are
compared with those of other components, and only edges that merge two components are emitted.

``members`` are ``(bucket, band, node, size, company)``, and ``texts`` are ``(node, bands, text)``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from runledger.functions.sql import union_by_name, aggregate_by
from runledger.llm.arrays import segment_ids, concat_ranges
from runledger.llm.components import components
from runledger.llm.grouping import (
    SALT_MASK_AGG,
    join_group_aggregates,
    add_salt,
    with_group_aggregates,
)
from runledger.llm.probminhash import Shingles, similarity, weighted_shingles
from runledger.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    split_batches,
    to_utf8_bytes,
)
from runledger.sources.scratch import materialize

# Buckets with more than this many blocks outside their largest component are pruned before tiling.
HOT_BUCKET_BLOCKS = 8

_EDGE_SCHEMA = "node BIGINT, other BIGINT"


class Verifier(NamedTuple):
    threshold: float
    width: int
    block_bytes: int

    def components(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return ``(node, component)`` for the graph of all similar pairs that share a bucket."""
        members = with_group_aggregates(
            members, ["bucket"], "node", "max(struct(company, node)).node pivot"
        )
        members = materialize(members.filter("node <> pivot"), "pivots")
        pivot_components = components(self._pivot_links(members, texts))
        labelled = members.join(
            pivot_components.hint("merge"), "node", "left"
        ).selectExpr(
            "bucket", "band", "node", "size", "coalesce(component, node) AS component"
        )
        unresolved = _get_unresolved_buckets(labelled)
        is_hot = unresolved["minor_size"] > HOT_BUCKET_BLOCKS * self.block_bytes
        if not unresolved.filter(is_hot).isEmpty():
            candidates = self._thinned(unresolved.filter(is_hot), texts)
            pruned = union_by_name(unresolved.filter(~is_hot), candidates)
            unresolved = _get_unresolved_buckets(pruned.select(labelled.columns))
        if unresolved.isEmpty():
            return pivot_components
        return components(self._tile_links(unresolved, texts).union(pivot_components))

    @property
    def _floor(self) -> float:
        """The similarity threshold minus a tolerance for floating-point error."""
        return self.threshold - 1e-9

    @property
    def _reach(self) -> float:
        """The maximum ``1/a + 1/b`` for texts with shared weights ``a`` and ``b`` to match."""
        return 1 + 1 / self._floor

    def _pivot_links(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        def verify_pairs(batches: Batches) -> Batches:
            for batch in split_batches(batches):
                left, right = (
                    weighted_shingles(to_utf8_bytes(batch[name]), self.width)
                    for name in ("text", "against")
                )
                scores = [
                    similarity(left.of(i), right.of(i)) for i in range(batch.num_rows)
                ]
                yield batch.select(["node", "other"]).filter(
                    np.array(scores) >= self._floor
                )

        pairs = add_salt(
            members.selectExpr("node", "pivot AS other").distinct(), "node"
        )
        texts = texts.select("node", "text")
        pivots = aggregate_by(pairs, ["other"], SALT_MASK_AGG).join(
            texts.toDF("other", "against").hint("merge"), "other"
        )
        text_pairs = join_group_aggregates(
            pairs.join(texts.hint("merge"), "node"), pivots, ["other"]
        )
        return map_batches(text_pairs, verify_pairs, _EDGE_SCHEMA)

    def _thinned(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Prune members that share too little shingle weight with other components to match.

        This removes the many texts that land in a bucket because of a common passage or template.
        """

        def explode_shingles(batches: Batches) -> Batches:
            for batch in split_batches(batches):
                shingles = weighted_shingles(to_utf8_bytes(batch["text"]), self.width)
                rows = batch.select(["node", "component"]).take(
                    segment_ids(np.diff(shingles.bounds))
                )
                rows = rows.append_column(
                    "shingle", pa.array(shingles.hashes.view(np.int64))
                )
                yield rows.append_column("weight", pa.array(shingles.weights))

        nodes = members.select("node", "component").distinct()
        schema = "node BIGINT, component BIGINT, shingle BIGINT, weight DOUBLE"
        shingles = map_batches(
            nodes.join(texts.hint("merge"), "node"), explode_shingles, schema
        )
        is_shared = "min(component) <> max(component) AS is_shared"
        shared = with_group_aggregates(
            shingles, ["shingle"], "node", is_shared, having="is_shared"
        )
        masses = aggregate_by(shared, ["node"], "sum(weight) AS mass")
        with_mass = materialize(
            members.join(masses.hint("merge"), "node"), "shared-masses"
        )
        max_mass_aggs = (
            "max(mass) AS of_all",
            "max(mass) FILTER (WHERE NOT is_major) AS of_minor",
        )
        with_mass = with_group_aggregates(with_mass, ["bucket"], "node", *max_mass_aggs)
        return with_mass.filter(
            f"1 / mass + 1 / if(is_major, of_minor, of_all) <= {self._reach}"
        )

    def _tile_links(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Find edges by comparing each minor-component block with itself and every later block."""
        block_bytes = self.block_bytes
        with_block = members.join(texts.hint("merge"), "node").selectExpr(
            "*",
            f"ceil(minor_size / {block_bytes}) AS n_minor",
            f"if(minor_size + major_size <= {block_bytes}, 0, ceil(major_size / {block_bytes})) AS n_major",
            "if(is_major AND n_major > 0, n_minor + pmod(xxhash64(node), n_major),"
            " pmod(xxhash64(node), n_minor)) AS block",
        )
        partners = "sequence(0, n_minor + if(block < n_minor, n_major, 0) - 1)"
        tiles = with_block.selectExpr(
            "*", f"explode({partners}) AS partner"
        ).selectExpr(
            "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile",
            *(
                "band",
                "block",
                "partner",
                "is_major",
                "node",
                "component",
                "bands",
                "text",
            ),
        )
        return map_groups(tiles, "tile", self._check_tile, _EDGE_SCHEMA)

    def _check_tile(self, _: int, batches: Batches) -> Batches:
        tile = pa.Table.from_batches(batches).sort_by("is_major")
        nodes, block, partner, is_major, component = (
            tile[name].to_numpy().copy()
            for name in ("node", "block", "partner", "is_major", "component")
        )
        # Compare each pair only in the first band where it shares a bucket.
        band_keys = (
            tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
        )
        prior_keys = band_keys[:, : tile["band"][0].as_py()]
        shingles = weighted_shingles(to_utf8_bytes(tile["text"]), self.width)
        similarity_bounds = _SimilarityBounds(shingles)
        mass = np.maximum(similarity_bounds.shared_mass(), 1e-9)
        candidates = np.flatnonzero(1 / mass + 1 / mass.max() <= self._reach)
        edges = []
        for position, row in enumerate(candidates[~is_major[candidates]]):
            others = candidates[position + 1 :]
            others = others[
                (component[others] != component[row]) & (block[others] == partner[row])
            ]
            others = others[(prior_keys[others] != prior_keys[row]).all(axis=1)]
            for other in others[
                similarity_bounds.upper_bounds(row, others) >= self._floor
            ]:
                if component[other] == component[row]:
                    continue
                if similarity(shingles.of(row), shingles.of(other)) >= self._floor:
                    component[component == component[other]] = component[row]
                    edges.append({"node": nodes[row], "other": nodes[other]})
        if edges:
            yield pa.RecordBatch.from_pylist(edges)


def _get_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, with sizes of the largest component and the rest."""
    members = add_salt(members, "node")
    component_sizes = aggregate_by(
        members, ["bucket", "component"], "sum(size) AS size", SALT_MASK_AGG
    )
    bucket_stats = aggregate_by(
        component_sizes,
        ["bucket"],
        "max(struct(size, component)).component AS major",
        "max(size) AS major_size",
        "sum(size) - max(size) AS minor_size",
        SALT_MASK_AGG,
    )
    joined = join_group_aggregates(
        members, bucket_stats.filter("minor_size > 0"), ["bucket"]
    )
    return materialize(
        joined.selectExpr("*", "component = major AS is_major"), "open-buckets"
    )


class _SimilarityBounds:
    """Cheap upper bounds on the pairwise similarities within one tile."""

    def __init__(self, shingles: Shingles):
        self._shingles = shingles
        self._sizes = np.diff(shingles.bounds)
        self._ids = pa.array(shingles.hashes).dictionary_encode().indices.to_numpy()
        self._lookup = np.zeros(len(self._ids))

    def shared_mass(self) -> np.ndarray:
        """Return the total weight of each text's shingles that also occur in another text."""
        is_shared = np.bincount(self._ids)[self._ids] > 1
        return np.add.reduceat(
            self._shingles.weights * is_shared, self._shingles.bounds[:-1]
        )

    def upper_bounds(self, row: int, others: np.ndarray) -> np.ndarray:
        """Bound each similarity using one maximum over all shared shingles, not one per shingle."""
        _, weights, offsets = self._shingles
        span = slice(*offsets[row : row + 2])
        indices = concat_ranges(offsets[others], self._sizes[others])
        self._lookup[self._ids[span]] = weights[span]
        x = self._lookup[self._ids[indices]]
        self._lookup[self._ids[span]] = 0
        shared = np.flatnonzero(x > 0)
        x, y, pair_ids = (
            x[shared],
            weights[indices[shared]],
            segment_ids(self._sizes[others])[shared],
        )
        x_shared, y_shared = (
            np.bincount(pair_ids, side, len(others))[pair_ids] for side in (x, y)
        )
        terms = 1 / (
            (1 - x_shared) / x
            + (1 - y_shared) / y
            + np.maximum(x_shared / x, y_shared / y)
        )
        return np.bincount(pair_ids, terms, len(others))
