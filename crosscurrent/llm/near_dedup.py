"""Clusters near-duplicate documents using b-bit MinHash and exact Jaccard verification."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    max_by,
    struct,
)

from crosscurrent.llm.arrays import (
    matrix_to_list_array,
    mix64,
    pack_rows,
    batch_slices,
    unpack_binary,
)
from crosscurrent.llm.components import connected_components, relabel
from crosscurrent.llm.frames import (
    SLICE_BYTES,
    Columns,
    Materializer,
    select_id_and_text,
    map_batches,
    map_texts,
    work_tables,
)
from crosscurrent.llm.joins import broadcast_or_salted_join, with_join_hint, salted_join
from crosscurrent.llm.minhash import MinHash, parity_bitmaps, shingle_sets
from crosscurrent.llm.tiles import (
    Tiles,
    build_all_pair_tiles,
    drop_singleton_buckets,
    map_tiles,
    sample_tiles,
)
from crosscurrent.llm.words import hash_ngrams
from crosscurrent.session import materialize

_SAMPLED_NEIGHBOURS = 64


def sketch_documents(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Compute each document's ``n_shingles``, 128-bit set ``digest``, ``bands`` and sketches."""

    def sketch(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        shingles, offsets = shingle_sets(texts, minhash.shingle_words)
        min_hashes = minhash.minima_of(shingles, offsets)
        prefix_sums = np.zeros((2, len(shingles) + 1), np.uint64)
        np.cumsum([shingles, mix64(shingles)], axis=1, out=prefix_sums[:, 1:])
        return {
            "doc_id": doc_ids,
            "n_shingles": np.diff(offsets),
            "digest": pack_rows(np.diff(prefix_sums[:, offsets]).T),
            "bands": matrix_to_list_array(minhash.bands(min_hashes)),
            "signature": pack_rows(minhash.signatures(min_hashes)),
            "parity": pack_rows(parity_bitmaps(shingles, offsets)),
        }

    schema = """doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>,
        signature binary, parity binary"""
    return map_texts(docs, sketch, schema)


def _deduplicate_sets(
    sketches: DataFrame, stage_table: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return distinct sets keyed by smallest id (``member``), and edges to their duplicates."""
    eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    sketch_aggs = (
        first(name).alias(name) for name in sketches.drop("doc_id", "digest").columns
    )
    member_aggs = F.min("doc_id").alias("member"), count("*").alias("holders")
    sets = stage_table(eligible.groupBy("digest").agg(*member_aggs, *sketch_aggs))
    duplicates = sets.filter("holders > 1").select(
        "digest", "holders", col("member").alias("a")
    )
    ids = eligible.select("digest", col("doc_id").alias("b"))
    edges = broadcast_or_salted_join(
        ids, duplicates, "digest", spread_by="b", size=col("holders")
    )
    return sets, edges.filter("a != b").select("a", "b").distinct()


def _find_candidates(sets: DataFrame, stage_table: Materializer) -> DataFrame:
    """Return sets that share an LSH bucket with another, with those ``buckets`` and their sizes."""
    shared = drop_singleton_buckets(
        sets.select("member", explode("bands").alias("bucket")), stage_table
    )
    buckets = collect_list(struct("bucket", "bucket_size")).alias("buckets")
    sketches = sets.select("member", "n_shingles", "signature", "parity")
    return stage_table(sketches.join(shared.groupBy("member").agg(buckets), "member"))


def _filter_pairs_by_sketch(
    tiles: Tiles, minhash: MinHash
) -> Iterator[tuple[np.ndarray, ...]]:
    """Filter cross-component pairs by sketch, yielding row indices and similarity estimates."""
    component, size = (tiles.rows[name].to_numpy() for name in ("team", "n_shingles"))
    signature, parity = (
        unpack_binary(tiles.rows[name], np.uint64)[0].reshape(len(component), -1)
        for name in ("signature", "parity")
    )
    min_estimate = minhash.lowest_estimate
    for a, b in tiles.pairs():
        estimate = minhash.estimate(signature[a], signature[b])
        is_candidate = (estimate >= min_estimate) & (component[a] != component[b])
        a = a[is_candidate]
        b = b[is_candidate]
        estimate = estimate[is_candidate]
        min_diff = np.bitwise_count(parity[a] ^ parity[b]).sum(axis=1, dtype=np.int64)
        min_diff = np.maximum(min_diff, np.abs(size[a] - size[b]))
        can_match = min_diff * (100 + minhash.percent) <= (size[a] + size[b]) * (
            100 - minhash.percent
        )
        yield a[can_match], b[can_match], estimate[can_match]


def _sample_pairs(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Pair each set with its most similar and a random candidate from a sample of its buckets."""

    def generate_pairs(tiles: Tiles) -> Iterator[Columns]:
        ids = tiles.rows["member"].to_numpy()
        for left, right, estimate in _filter_pairs_by_sketch(tiles, minhash):
            a = ids[np.append(left, right)]
            b = ids[np.append(right, left)]
            rand = hash_ngrams([a.view(np.uint64), b.view(np.uint64)]) / 2.0**64
            for strategy, score in enumerate(
                [np.tile(estimate, 2) + rand * 1e-6, rand]
            ):
                order = np.argsort(-score)
                best = order[np.unique(a[order], return_index=True)[1]]
                strategies = np.full(len(best), strategy)
                yield {
                    "a": a[best],
                    "way": strategies,
                    "b": b[best],
                    "merit": score[best],
                }

    tiled = sample_tiles(members, _SAMPLED_NEIGHBOURS)
    candidate_pairs = map_tiles(
        tiled, generate_pairs, "a bigint, way int, b bigint, merit double"
    )
    best_pairs = candidate_pairs.groupBy("a", "way").agg(
        max_by("b", "merit").alias("b")
    )
    return best_pairs.select("a", "b")


def _find_remaining_pairs(
    members: DataFrame, minhash: MinHash, block_rows: int, stage_table: Materializer
) -> DataFrame:
    """Return all candidate pairs that share a bucket but are still in different components."""

    def generate_pairs(tiles: Tiles) -> Iterator[Columns]:
        ids = tiles.rows["member"].to_numpy()
        for left, right, _ in _filter_pairs_by_sketch(tiles, minhash):
            yield {"a": ids[left], "b": ids[right]}

    return map_tiles(
        build_all_pair_tiles(members, block_rows, stage_table),
        generate_pairs,
        "a bigint, b bigint",
    )


def _join_texts(
    pairs: DataFrame, texts: DataFrame, stage_table: Materializer
) -> DataFrame:
    """Deduplicate the pairs and join each to its ``text_a`` and ``text_b``.

    Both joins are salted: a document on the boundary of a large cluster is paired with every
    member, so either id can be a hot key.
    """
    ordered = pairs.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    with_text_b = salted_join(
        stage_table(ordered.distinct()), texts.toDF("b", "text_b"), "b", spread_by="a"
    )
    return salted_join(with_text_b, texts.toDF("a", "text_a"), "a", spread_by="b")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, minhash: MinHash, stage_table: Materializer
) -> DataFrame:
    """Return the distinct pairs whose exact Jaccard similarity meets the threshold."""

    def to_shingles(text_array: pa.Array) -> list[np.ndarray]:
        shingles, offsets = shingle_sets(text_array, minhash.shingle_words)
        return np.split(shingles, offsets[1:-1])

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * overlap >= minhash.percent * (len(left) + len(right) - overlap)

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sizes = sum(
                pc.binary_length(batch[name]).to_numpy()
                for name in ("text_a", "text_b")
            )
            for row_slice in batch_slices(sizes, SLICE_BYTES):
                chunk = batch[row_slice]
                mask = list(
                    map(
                        is_similar,
                        to_shingles(chunk["text_a"]),
                        to_shingles(chunk["text_b"]),
                    )
                )
                yield {"a": chunk["a"].filter(mask), "b": chunk["b"].filter(mask)}

    return map_batches(
        _join_texts(pairs, texts, stage_table), verify_batches, "a bigint, b bigint"
    )


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_rows: int = 1024
) -> DataFrame:
    """Assign each row to a connected component of near-duplicate documents.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``. The smallest id in a
    component is its ``component_id`` and is marked as kept. Text is split on whitespace, with A-Z
    lowercased, and is never truncated. Null or blank text matches nothing. Rows with the same id
    count as one document. A row with a null id matches nothing, has no component and is kept.
    Other columns are dropped, and empty input produces empty output.

    Identical shingle sets are deduplicated before comparison. The first pass verifies just two
    candidates per set, which connects a dense cluster of any size at linear cost (Holm et al.,
    2019). The second pass checks all same-bucket pairs still in different components, in tiles of
    ``block_rows``, so bucket sizes are not capped.
    """
    with work_tables() as stage_table:
        sketches = stage_table(sketch_documents(docs, minhash))
        sets, exact_edges = _deduplicate_sets(sketches, stage_table)
        candidates = _find_candidates(sets, stage_table).withColumn(
            "team", col("member")
        )
        candidate_ids = with_join_hint(candidates.select(col("member").alias("doc_id")))
        texts = stage_table(
            select_id_and_text(docs)
            .join(candidate_ids, "doc_id", "left_semi")
            .distinct()
        )

        def explode_buckets(df: DataFrame) -> DataFrame:
            return df.select("*", inline("buckets")).drop("buckets")

        sampled_edges = _verify_pairs(
            _sample_pairs(explode_buckets(candidates), minhash),
            texts,
            minhash,
            stage_table,
        )
        components = connected_components(
            stage_table(exact_edges.unionByName(sampled_edges)), stage_table
        )
        members = explode_buckets(relabel(candidates, "team", components))
        remaining_pairs = _find_remaining_pairs(
            members, minhash, block_rows, stage_table
        )
        cross_edges = _verify_pairs(remaining_pairs, texts, minhash, stage_table)
        component_edges = relabel(
            relabel(cross_edges, "a", components), "b", components
        ).distinct()
        merged_components = connected_components(
            stage_table(component_edges), stage_table
        )

        result = sketches.select(
            "doc_id", "n_shingles", col("doc_id").alias("component_id")
        )
        result = relabel(result, "component_id", components)
        result = relabel(result, "component_id", merged_components, spread_by="doc_id")
        return materialize(result.withColumn("kept", expr("doc_id <=> component_id")))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns.

    Rows are also deduplicated by id and text, treating null ids as equal.
    """
    id_counts = find_near_duplicates(docs, minhash).groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(id_counts.filter("count > 1 OR NOT kept"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = with_join_hint(ids.select("doc_id"))
        return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), how)

    unique_docs = filter_by_ids(duplicate_ids, "left_anti")
    repeated_ids = duplicate_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(repeated_ids, "left_semi").dropDuplicates(["doc_id", "text"])
    )
