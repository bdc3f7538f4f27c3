"""Test embedding deduplication against a brute-force comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crosscurrent.llm import embedding_dedup, queries
from crosscurrent.llm.cross_polytope import (
    CrossPolytopeLSH,
    hadamard_transform,
    normalize_vectors,
)
from crosscurrent.llm.embedding_dedup import find_near_duplicate_vectors
from crosscurrent.llm.statements import EMBEDDING_GROUPS_SQL
from tests.llm.corpus import (
    reference_connected_components,
    run_duckdb_query,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, column, make_df, collect_records

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def rotate_vectors(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_cluster(count, cosine, rng):
    return rotate_vectors(
        np.tile(normalize_vectors(rng.normal(size=(1, 48))), (count, 1)), cosine, rng
    )


@pytest.fixture(scope="module")
def planted():
    """Build a tight cluster, a borderline cluster, and pairs just above and below the threshold."""
    rng = np.random.default_rng(1)
    anchors = normalize_vectors(rng.normal(size=(120, 48)))
    neighbors = [
        rotate_vectors(anchors[:60], 0.9301, rng),
        rotate_vectors(anchors[60:], 0.9299, rng),
    ]
    return rng.permutation(
        np.vstack(
            [
                make_cluster(150, 0.995, rng),
                make_cluster(150, 0.962, rng),
                anchors,
                *neighbors,
            ]
        )
    )


def test_transform_matches_hadamard_matrix():
    signs = [[(-1) ** (row & col).bit_count() for col in range(8)] for row in range(8)]
    assert np.allclose(hadamard_transform(np.eye(8)), np.array(signs) / math.sqrt(8))


@pytest.mark.parametrize("buckets", [1, 3000, 200_000])
def test_lsh_maintains_recall_across_bucket_counts(buckets):
    rng = np.random.default_rng(2)
    lsh = CrossPolytopeLSH.tuned(64, buckets, 0.93, 1e-5)
    vectors = normalize_vectors(rng.normal(size=(1000, 64)))
    hashes, neighbor_hashes = (
        lsh.buckets(batch) for batch in (vectors, rotate_vectors(vectors, 0.93, rng))
    )
    assert all(set(a) & set(b) for a, b in zip(hashes, neighbor_hashes))
    false_positive_rate = np.mean(
        [bool(set(a) & set(b)) for a, b in zip(hashes, hashes[1:])]
    )
    assert false_positive_rate < min(0.4, 0.005 + lsh.tables * lsh.probes / buckets)


def test_query_matches_reference_sql(spark, tmp_path, planted):
    columns = {
        "vec_id": range(len(planted)),
        "embedding": pa.array(planted.tolist(), pa.list_(pa.float32())),
        "label": [n % 2 for n in range(len(planted))],
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    expected = run_duckdb_query(tmp_path, "embeddings", EMBEDDING_GROUPS_SQL)
    assert_same_rows(queries.embedding_duplicates(spark, str(tmp_path)), expected)


def test_oversized_buckets_count_each_link_once(spark, scattered, planted):
    vectors = np.vstack([planted, planted[:40]])
    adjacency = vectors @ vectors.T >= 0.93
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    df = make_df(
        spark,
        VECTORS_SCHEMA,
        [(n, vector, 0) for n, vector in enumerate(vectors.tolist())],
    )
    expected = [
        {
            "vec_id": n,
            "n_links": int(adjacency[n].sum()) - 1,
            "component_id": root,
            "kept": n == root,
        }
        for n, root in roots.items()
    ]
    assert_same_rows(find_near_duplicate_vectors(df, block_rows=32), expected)


def test_tight_cluster_skips_pairwise_verification(spark, monkeypatch):
    row_counts = []
    original_verify = embedding_dedup._verified

    def record_row_count(tiled_df, *args):
        row_counts.append(tiled_df.count())
        return original_verify(tiled_df, *args)

    monkeypatch.setattr(embedding_dedup, "_verified", record_row_count)
    vectors = make_cluster(3000, 0.997, np.random.default_rng(3)).tolist()
    df = make_df(
        spark, VECTORS_SCHEMA, [(n, vector, 0) for n, vector in enumerate(vectors)]
    )
    assert set(column(find_near_duplicate_vectors(df), "n_links")) == {2999}
    assert row_counts == [0]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *((100 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)),
        *((None, [1.0, 0.0], 0), (1, [1.0, 0.0], None), (2, [1.0, 0.0], None)),
        *((3, [1.0, 0.0], 1), (4, [1.0, 0.0, 0.0], 0), (5, [-1.0, 0.0], 0)),
        *(
            (6, [1.0, 0.0], 0),
            (6, [1.0, 0.0], 0),
            (7, [1e300, 1e298], 0),
            (8, [1e-300, 0.0], 0),
        ),
        *((9, [1.0] * 700, 0), (10, [2.0] * 700, 0)),
    ]
    actual = collect_records(
        find_near_duplicate_vectors(
            with_conflicting_columns(make_df(spark, VECTORS_SCHEMA, rows))
        )
    )
    duplicates = {6: (3, 6), 7: (3, 6), 8: (3, 6), 9: (1, 9), 10: (1, 9)}
    expected = [
        {"vec_id": n, "n_links": n_links, "component_id": root, "kept": n == root}
        for n, _, _ in rows
        for n_links, root in [duplicates.get(n, (0, n))]
    ]
    assert_same_rows(actual, expected)


def test_handles_empty_table(spark):
    assert (
        collect_records(find_near_duplicate_vectors(make_df(spark, VECTORS_SCHEMA, [])))
        == []
    )
