"""Cluster near-duplicate embeddings using cross-polytope LSH and exact verification."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    first,
    forall,
    lit,
    log2,
    max_by,
    min_by,
    monotonically_increasing_id,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from crosscurrent.functions.frames import require_columns
from crosscurrent.llm.arrays import (
    matrix_to_list_array,
    pack_rows,
    batch_slices,
    unpack_binary,
)
from crosscurrent.llm.components import (
    connected_components,
    relabel,
    find_component_roots,
)
from crosscurrent.llm.cross_polytope import (
    CrossPolytopeLSH,
    max_hamming_distance,
    padded_width,
    normalize_vectors,
)
from crosscurrent.llm.frames import Columns, Materializer, map_batches, work_tables
from crosscurrent.llm.joins import broadcast_or_salted_join, with_join_hint
from crosscurrent.llm.tiles import (
    Tiles,
    build_all_pair_tiles,
    drop_singleton_buckets,
    map_tiles,
    sample_tiles,
)
from crosscurrent.session import materialize

_VALUES_PER_BATCH = 2**17
_LARGE_BUCKET_SIZE = 16

LSHSchemes = Mapping[int, CrossPolytopeLSH]


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _add_fingerprints(embeddings: DataFrame) -> DataFrame:
    """Add ``space``, a hash of label and dimension, and a 128-bit ``digest`` for valid rows."""
    require_columns(embeddings, ["vec_id", "embedding", "label"])
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = col("embedding") if is_float32 else col("embedding").cast("array<double>")
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & forall(vector, lambda value: F.abs(value) < math.inf)
        & exists(vector, lambda value: value != 0)
    )
    hash_parts = (
        xxhash64(lit(part), "label", vector).alias(part) for part in ("high", "low")
    )
    return embeddings.select(
        col("vec_id").cast("bigint"),
        vector.alias("vector"),
        xxhash64("label", size(vector)).alias("space"),
        when(is_valid, struct(*hash_parts)).alias("digest"),
    )


def _build_lsh_schemes(
    vectors: DataFrame, threshold: float, miss_rate: float, block_rows: int
) -> LSHSchemes:
    """Tune one LSH scheme per padded width so unrelated vectors fill half a block per bucket."""
    space_counts = vectors.groupBy("space", size("vector").alias("dimensions")).count()
    max_counts: dict[int, int] = {}
    for exponent, count in (
        space_counts.groupBy(ceil(log2("dimensions"))).max("count").collect()
    ):
        width = padded_width(2**exponent)
        max_counts[width] = max(count, max_counts.get(width, 0))
    return {
        width: CrossPolytopeLSH.tuned(
            width, 2 * count / block_rows, threshold, miss_rate
        )
        for width, count in max_counts.items()
    }


def _hash_vectors(vectors: DataFrame, schemes: LSHSchemes) -> DataFrame:
    """Compute each vector's signature (``signs``) and LSH ``buckets``, scoped to its ``space``."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                group = batch.filter(lengths == length)
                scheme = schemes[padded_width(length)]
                for rows in batch_slices(
                    np.full(len(group), scheme.width), _VALUES_PER_BATCH
                ):
                    unit_vectors = normalize_vectors(_to_matrix(group["vector"][rows]))
                    keys = scheme.buckets(unit_vectors).view(np.int64)
                    yield {
                        "member": group["member"][rows],
                        "signs": pack_rows(scheme.signs(unit_vectors)),
                        "buckets": matrix_to_list_array(
                            keys ^ group["space"][rows].to_numpy()[:, None]
                        ),
                    }

    schema = "member bigint, signs binary, buckets array<bigint>"
    return map_batches(
        vectors.select("member", "space", "vector"), hash_batches, schema
    )


def _find_candidates(
    vectors: DataFrame,
    schemes: LSHSchemes,
    max_distance: int,
    block_rows: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Return vectors with ``promising`` buckets, which are oversized or hold a similar signature.

    Most vectors that share a bucket are unrelated. Comparing 16-byte signatures filters them out,
    so only vectors with a likely match are replicated to their buckets.
    """

    def filter_by_signature(tiles: Tiles) -> Iterator[Columns]:
        rows = tiles.rows
        signs = (
            unpack_binary(rows["signs"], np.uint64)[0].reshape(len(rows), -1).T.copy()
        )
        is_candidate = rows["bucket_size"].to_numpy() > block_rows
        for a, b in tiles.pairs():
            is_similar = (
                sum(np.bitwise_count(word[a] ^ word[b]) for word in signs)
                <= max_distance
            )
            is_candidate[a[is_similar]] = is_candidate[b[is_similar]] = True
        yield {name: rows[name].filter(is_candidate) for name in ("member", "bucket")}

    hashed = checkpoint(_hash_vectors(vectors, schemes))
    bucketed = hashed.select("member", "signs", explode("buckets").alias("bucket"))
    tiled = sample_tiles(drop_singleton_buckets(bucketed, checkpoint), block_rows)
    candidates = map_tiles(tiled, filter_by_signature, "member bigint, bucket bigint")
    candidates = checkpoint(
        candidates.groupBy("member").agg(collect_list("bucket").alias("promising"))
    )
    max_buckets = max(
        (scheme.tables * scheme.probes for scheme in schemes.values()), default=0
    )
    return checkpoint(
        vectors.drop("digest", "space")
        .join(with_join_hint(candidates, row_bytes=64 + 8 * max_buckets), "member")
        .join(hashed.drop("signs"), "member")
    )


def _explode_buckets(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("bucket", explode("promising")).drop("promising")


def _cosine_similarity(left: str, right: str) -> Column:
    """Compute the cosine similarity of two columns; null if their norms risk over- or underflow."""

    def dot(a: str, b: str) -> Column:
        products = zip_with(a, b, lambda x, y: x.cast("double") * y)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    sq_norms = [dot(left, left), dot(right, right)]
    is_stable = sq_norms[0].between(1e-150, 1e150) & sq_norms[1].between(1e-150, 1e150)
    return when(is_stable, dot(left, right) / sqrt(sq_norms[0] * sq_norms[1]))


def _find_cliques(
    candidates: DataFrame, threshold: float, checkpoint: Materializer
) -> DataFrame:
    """Find cliques of guaranteed near-duplicates and return each ``member``'s clique as ``team``.

    One anchor is sampled per large bucket. Vectors within half the threshold angle of an anchor
    are within the full angle of each other, so their edges are counted without pairwise comparison.
    """
    bucketed = _explode_buckets(candidates)
    sampled_anchor = min_by("member", xxhash64("vec_id")).alias("anchor")
    bucket_stats = bucketed.groupBy("bucket").agg(
        F.count("*").alias("crowd"), sampled_anchor
    )
    anchors = candidates.select(
        col("member").alias("anchor"), col("vector").alias("centre")
    )
    anchors = checkpoint(
        bucket_stats.filter(col("crowd") >= _LARGE_BUCKET_SIZE).join(anchors, "anchor")
    )
    max_dim = anchors.agg(F.max(size("centre"))).first()[0] or 0
    return (
        broadcast_or_salted_join(
            bucketed, anchors, "bucket", spread_by="member", row_bytes=64 + 8 * max_dim
        )
        .filter(
            _cosine_similarity("vector", "centre")
            >= math.sqrt((1 + threshold) / 2) + 1e-9
        )
        .groupBy("member")
        .agg(max_by("anchor", struct("crowd", "anchor")).alias("team"))
    )


def _assign_cliques(members: DataFrame, cliques: DataFrame) -> DataFrame:
    """Add the clique id as ``team``. Unmatched members form singleton cliques."""
    return members.join(cliques, "member", "left").withColumn(
        "team", coalesce("team", "member")
    )


def _find_new_edges(
    left: pa.RecordBatch, right: pa.RecordBatch, threshold: float, schemes: LSHSchemes
) -> tuple[np.ndarray, np.ndarray]:
    """Find cross-clique edges between two blocks, each only under its lowest shared bucket key."""
    a_vectors, b_vectors = (
        normalize_vectors(_to_matrix(side["vector"])) for side in (left, right)
    )
    is_cross_clique = left["team"].to_numpy()[:, None] != right["team"].to_numpy()
    a, b = np.nonzero((a_vectors @ b_vectors.T >= threshold) & is_cross_clique)
    num_tables = schemes[padded_width(a_vectors.shape[1])].tables
    bucket_key = left["bucket"][0].as_py()
    a_tables, b_tables = (
        np.split(_to_matrix(side["buckets"]).T, num_tables) for side in (left, right)
    )
    for a_probes, b_probes in zip(a_tables, b_tables):
        for keys in a_probes:
            shares_lower_key = (keys[a] < bucket_key) & (keys[a] == b_probes[:, b]).any(
                axis=0
            )
            a, b = a[~shares_lower_key], b[~shares_lower_key]
    return a, b


def _verified(tiled: DataFrame, threshold: float, schemes: LSHSchemes) -> DataFrame:
    """Verify pairs per tile, returning each matched vector's degree and smallest reachable id."""

    def verify_tiles(tiles: Tiles) -> Iterator[Columns]:
        rows = tiles.rows
        ids = rows["vec_id"].to_numpy()
        copy_counts = rows["copies"].to_numpy()
        degrees = np.zeros(len(rows), np.int64)
        roots = ids.copy()
        for left, right in tiles.blocks():
            if left.start == left.stop or right.start == right.stop:
                continue
            a, b = _find_new_edges(rows[left], rows[right], threshold, schemes)
            a, b = a + left.start, b + right.start
            a, b = a[a < b], b[a < b]
            np.add.at(degrees, np.append(a, b), copy_counts[np.append(b, a)])
            nodes, root_indices = find_component_roots(a, b)
            np.minimum.at(roots, root_indices, ids[nodes])
            roots[nodes] = roots[root_indices]
        matched = degrees > 0
        members = rows["member"].filter(matched)
        yield {
            "member": members,
            "links": degrees[matched],
            "a": roots[matched],
            "b": ids[matched],
        }

    return map_tiles(
        tiled, verify_tiles, "member bigint, links bigint, a bigint, b bigint"
    )


def _count_edges(
    members: DataFrame, verified: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Return the edge count and the clique's smallest id (``captain``) per matched ``digest``."""
    cliques = members.groupBy("team").agg(
        F.min("vec_id").alias("captain"), (F.sum("copies") - 1).alias("team_mates")
    )
    cliques = checkpoint(cliques.filter("team_mates > 0"))
    return (
        broadcast_or_salted_join(members, cliques, "team", "left", spread_by="member")
        .join(
            verified.groupBy("member").agg(F.sum("links").alias("links")),
            "member",
            "left",
        )
        .selectExpr(
            "digest", "captain", "zeroifnull(team_mates) + zeroifnull(links) AS n_links"
        )
        .filter("n_links > 0")
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    miss_rate: float = 1e-5,
    block_rows: int = 512,
) -> DataFrame:
    """Cluster near-duplicates, returning ``n_links``, ``component_id`` and ``kept`` for each row.

    The input needs ``vec_id``, ``embedding`` and ``label``. Two rows match if their labels and
    dimensions are equal and their double-precision cosine similarity is at least ``threshold``.
    There are no false positives, and a pair right at the threshold is missed with a probability of
    about twice ``miss_rate`` at any table size. The smallest id in each component is kept.

    Rows with a null id or label, and vectors that are null, empty, all zero or contain non-finite
    values, match nothing and are kept. Duplicate rows match each other, and rows that share an id
    share a component. Other columns are ignored, and empty input gives an empty result.

    Vectors are deduplicated, hashed, and prefiltered by signature. Tight clusters become cliques,
    and all other pairs in a bucket are verified in tiles of ``block_rows``, so nothing is capped.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    with work_tables() as checkpoint:
        fingerprinted = _add_fingerprints(embeddings)
        first_values = (first(name).alias(name) for name in ("vector", "space"))
        vectors = checkpoint(
            fingerprinted.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min("vec_id").alias("vec_id"),
                F.count("*").alias("copies"),
                *first_values,
            )
            .withColumn("member", monotonically_increasing_id())
        )
        schemes = _build_lsh_schemes(vectors, threshold, miss_rate, block_rows)
        max_distance = max_hamming_distance(threshold, miss_rate)
        candidates = _find_candidates(
            vectors, schemes, max_distance, block_rows, checkpoint
        )
        cliques = with_join_hint(
            checkpoint(_find_cliques(candidates, threshold, checkpoint))
        )
        tiled = build_all_pair_tiles(
            _explode_buckets(_assign_cliques(candidates, cliques)),
            block_rows,
            checkpoint,
        )
        verified = checkpoint(_verified(tiled, threshold, schemes))

        edge_counts = checkpoint(
            _count_edges(_assign_cliques(vectors, cliques), verified, checkpoint)
        )
        ids = fingerprinted.select("vec_id", "digest")
        joined = checkpoint(
            broadcast_or_salted_join(
                ids, edge_counts, "digest", "left", spread_by="vec_id"
            )
        )
        clique_edges = joined.select(
            col("captain").alias("a"), col("vec_id").alias("b")
        )
        edges = checkpoint(
            verified.select("a", "b").union(clique_edges).filter("a != b").distinct()
        )

        result = joined.select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            col("vec_id").alias("component_id"),
        )
        result = relabel(
            result, "component_id", connected_components(edges, checkpoint)
        )
        return materialize(result.withColumn("kept", expr("vec_id <=> component_id")))
