import math

import numpy as np
import pyarrow as pa
import pytest

from innflow.llm import queries
from innflow.llm.neighbours import top_k_inner_products
from innflow.llm.queries_sql import NEAREST_EMBEDDINGS_SQL
from innflow.llm.voronoi import plan_routes
from tests.llm.corpus import sample_rows, with_conflicting_columns
from tests.support import assert_matches_sql, get_data_set_path, create_df, collect_rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_neighbours(query_rows, corpus_rows, k):
    for query_id, query in sorted(query_rows):
        candidates = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in corpus_rows
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def expected_embedding_neighbours(rows):
    rows = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector, *_ in rows
    ]
    return list(
        brute_force_neighbours([row for row in rows if row[0] % 20 == 0], rows, 20)
    )


def test_sample_embeddings_match_brute_force(spark):
    result = queries.nearest_embeddings(spark, get_data_set_path("sf0.01"))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert collect_rows(result) == expected_embedding_neighbours(
        sample_rows("embeddings")
    )
    assert_matches_sql(
        result.toArrow(), NEAREST_EMBEDDINGS_SQL, get_data_set_path("sf0.01")
    )


def test_excludes_invalid_vectors_and_keeps_valid_edge_cases(spark, tmp_path):
    edge_cases = [
        (0, [0.0, 0.0]),
        (20, [0.5, -0.25]),
        (-40, [1.0]),
        (60, []),
        (80, [2.0**24, 0.5, 1.0]),
    ]
    edge_cases += [
        (3, [0.5, 0.5]),
        (3, [0.5, 0.5]),
        (2, [0.5, 0.5]),
        (4, [2.0**24 - 1, 0.0, 1 / 64]),
    ]
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf],
        [-math.inf],
        [1e30],
    ]
    rows = [
        *edge_cases,
        (None, [1.0]),
        *((100 + 20 * n, vector) for n, vector in enumerate(invalid_vectors)),
    ]
    embeddings_df = with_conflicting_columns(
        create_df(spark, "vec_id bigint, embedding array<float>", rows)
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert collect_rows(
        queries.nearest_embeddings(spark, tmp_path)
    ) == expected_embedding_neighbours(edge_cases)


def test_search_in_small_blocks_is_exact_with_clusters_ties_and_skew(spark):
    rng = np.random.default_rng(1)
    angles = rng.integers(0, 8, 900) * math.pi / 4 + rng.normal(0, 0.03, 900)
    points = np.rint(200 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(
        int
    )
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    query_rows = rows[::7]
    result = top_k_inner_products(
        create_df(spark, VECTOR_SCHEMA, query_rows),
        create_df(spark, VECTOR_SCHEMA, rows),
        5,
        8,
        200,
    )
    assert collect_rows(result) == list(brute_force_neighbours(query_rows, rows, 5))


def test_handles_empty_blocks_and_shards(spark):
    rows = [(n, [n % 3, 1]) for n in range(12)]
    result = top_k_inner_products(
        create_df(spark, VECTOR_SCHEMA, rows),
        create_df(spark, VECTOR_SCHEMA, rows),
        20,
        1,
        1,
    )
    assert collect_rows(result) == list(brute_force_neighbours(rows, rows, 20))


def test_float_vectors_get_float_scores(spark):
    vectors_df = create_df(
        spark, "vec_id int, vector array<float>", [(1, [0.5]), (2, [0.25]), (3, [-2.0])]
    )
    actual = collect_rows(top_k_inner_products(vectors_df, vectors_df, 1))
    assert actual == [(1, 1, 2, 0.125), (2, 1, 1, 0.125), (3, 1, 2, -0.5)]


def test_distance_bounds_prune_distant_cells():
    pivots = np.array([[1.0, 0.0], [-1.0, 0.0]])
    cells = pa.table({"cell": [0, 1], "size": [5, 5], "radius": [0.1, 0.2]})
    pivot_neighbours = pa.table(
        {"vec_id": [1, 2, 3], "cell": [0, 0, 1], "distance": [0.01, 0.02, 0.0]}
    )
    routes = plan_routes(pivots, cells, pivot_neighbours, k=1, group_queries=5)
    assert routes.groups.tolist() == [0, 1]
    assert routes.reach == pytest.approx([0.22, 2.41], abs=1e-3)


def test_empty_input_or_self_match_returns_no_rows(spark):
    single_row_df = create_df(spark, VECTOR_SCHEMA, [(1, [1])])
    empty_df = create_df(spark, VECTOR_SCHEMA, [])
    for query_df, corpus_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert top_k_inner_products(query_df, corpus_df, 3).count() == 0
