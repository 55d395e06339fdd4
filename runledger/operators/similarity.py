"""Approximate nearest-neighbour search over known sets by Jaccard similarity (MinHash LSH).

Logs share most of their templates, so LSH buckets are too large for all-pairs comparison. Instead,
buckets of several band widths each select a few known sets as *representatives*. A query set is
compared only with its buckets' representatives, so candidate pairs grow linearly with the number
of sets. No set is ever collected into a single row, and sets of all sizes use the same code path.
"""

import itertools

from pyspark.sql import DataFrame

from runledger.functions.sql import aggregate_by
from runledger.operators.joins import join_many_to_many, join_salted
from runledger.sources.scratch import materialize

# LSH bands are slices of the MinHash signature: one of each width in DEPTHS at every stride.
NUM_MINHASHES = 96
STRIDE = 5
DEPTHS = (2, 4, 7, 11, 16)

# Number of top candidates per set, by MinHash overlap, whose exact similarity is computed.
MAX_CANDIDATES = 8

# The LSH index replicates each set under dozens of bucket keys.
_INDEX_GROWTH = 200


def find_nearest_known_sets(tokens_df: DataFrame) -> DataFrame:
    """Return ``(set_id, match_id, similarity)`` from distinct rows ``(set_id, is_known, token)``.

    Each query set (``is_known`` is false) gets the best known set found, if any, with the exact
    similarity. The search is approximate; recall improves with the similarity of the best match.
    """
    sizes_df = aggregate_by(tokens_df, ["set_id"], "count(*) AS size")
    vocab_df = aggregate_by(
        tokens_df, ["token"], "any(is_known) AND any(NOT is_known) AS is_shared"
    )
    shared_tokens_df = join_salted(
        tokens_df, vocab_df.filter("is_shared"), ["token"], "set_id", "semi"
    )
    shared_tokens_df = materialize(shared_tokens_df, "shared-tokens")
    min_hashes = ", ".join(f"min(hash({seed}, token))" for seed in range(NUM_MINHASHES))
    sets_df = aggregate_by(
        shared_tokens_df,
        ["set_id", "is_known"],
        "count(*) AS shared",
        "bit_xor(xxhash64(token)) AS content",
        f"array({min_hashes}) AS min_hashes",
    ).join(sizes_df, "set_id")
    # Deduplicate by ``shape``: sets with the same shared tokens and size have equal similarities.
    sets_df = materialize(
        sets_df.selectExpr("*", "xxhash64(content, size) AS shape"), "token-sets"
    )
    sketch = "min(struct(size, set_id, shared, min_hashes)) AS sketch"
    sketches_df = aggregate_by(sets_df, ["is_known", "shape"], sketch)

    candidates_df = materialize(_select_top_candidates(sketches_df), "finalists")
    query_tokens_df = shared_tokens_df.filter("NOT is_known").select("set_id", "token")
    known_tokens_df = shared_tokens_df.filter("is_known").selectExpr(
        "set_id AS match_id", "token"
    )
    pair_tokens_df = join_many_to_many(
        query_tokens_df, candidates_df, ["set_id"], "token", "match_id"
    )
    similarities_df = aggregate_by(
        join_salted(
            pair_tokens_df, known_tokens_df, ["match_id", "token"], "set_id", "semi"
        ),
        ["shape", "match_id", "sizes"],
        "count(*) / (sizes - count(*)) AS similarity",
    )
    best_df = aggregate_by(
        similarities_df, ["shape"], "max(struct(similarity, match_id)) AS best"
    )
    query_sets_df = sets_df.filter("NOT is_known").select("set_id", "shape")
    matches_df = join_salted(query_sets_df, best_df, ["shape"], "set_id")
    return matches_df.selectExpr("set_id", "best.match_id", "best.similarity")


def _select_top_candidates(sketches_df: DataFrame) -> DataFrame:
    """Return ``(shape, set_id, match_id, sizes)`` for the top candidates of each query ``shape``."""
    band_starts = range(1, NUM_MINHASHES - max(DEPTHS) + 2, STRIDE)
    bands = ", ".join(
        map(str, [(1, NUM_MINHASHES), *itertools.product(band_starts, DEPTHS)])
    )
    bucketed_df = sketches_df.selectExpr(
        "*", f"inline(array({bands})) AS (start, depth)"
    ).selectExpr(
        *sketches_df.columns,
        "xxhash64(slice(sketch.min_hashes, start, depth)) AS bucket",
    )
    # Pick the smallest set, which has the fewest extra tokens, and a second one pseudo-randomly.
    representatives_expr = (
        "array(min(sketch), min_by(sketch, xxhash64(bucket, shape))) AS delegates"
    )
    representatives_df = aggregate_by(
        bucketed_df.filter("is_known"), ["bucket"], representatives_expr
    )
    bucket_matches_df = join_salted(
        bucketed_df.filter("NOT is_known"),
        representatives_df,
        ["bucket"],
        "shape",
        growth=_INDEX_GROWTH,
    )
    pairs_df = bucket_matches_df.selectExpr(
        "shape", "sketch.*", "explode(delegates) AS known"
    ).selectExpr(
        "shape",
        "set_id",
        "known.set_id AS match_id",
        "size + known.size AS sizes",
        "shared + known.shared AS shared",
        "size(array_intersect(min_hashes, known.min_hashes)) AS agreeing",
    )
    score = f"agreeing / (agreeing + {NUM_MINHASHES}) * shared / sizes"
    rank = f"row_number() OVER (PARTITION BY shape ORDER BY {score} DESC, match_id) AS place"
    ranked_df = pairs_df.distinct().selectExpr(
        "shape", "set_id", "match_id", "sizes", rank
    )
    return ranked_df.filter(f"place <= {MAX_CANDIDATES}").drop("place")
