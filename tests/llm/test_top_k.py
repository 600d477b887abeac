"""Test histogram-based top-k selection against a full sort of the scores."""

import math
import random

import pytest
from pyspark.sql.functions import col

from jointstats.catalog import load_reference_sql
from jointstats.llm.queries import nearest_embeddings
from jointstats.llm.top_k import quantize, top_k
from tests.comparison import assert_rows, assert_same_rows, run_sql

VECTORS_SCHEMA = "vec_id long, vector array<long>"
MAX_LONG = 2**63 - 1


def brute_force_top_k(queries, candidates, k):
    def filter_valid(rows):
        return [
            (n, v) for n, v in rows if n is not None and v is not None and None not in v
        ]

    def clamped_dot_product(left, right):
        return max(-MAX_LONG, min(MAX_LONG, sum(x * y for x, y in zip(left, right))))

    for query_id, query in filter_valid(queries):
        ranked = sorted(
            (-clamped_dot_product(query, v), n)
            for n, v in filter_valid(candidates)
            if n != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(ranked[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("spread", [1, 300, 2**32])
def test_matches_reference_with_ties_and_large_scores(frame, clashing, spread):
    rng = random.Random(spread)
    rows = [
        (n, [rng.randint(-spread, spread) >> n % 9 for _ in range(4)])
        for n in range(150)
    ]
    rows += [(None, [1, 2]), (200, None), (201, [1, None]), (202, []), (203, [-5])] + [
        rows[3]
    ] * 2
    queries = rows[:12] + rows[-7:]
    result_df = top_k(
        clashing(frame(VECTORS_SCHEMA, *queries)),
        clashing(frame(VECTORS_SCHEMA, *rows)),
        5,
        16,
    )
    assert_rows(result_df, brute_force_top_k(queries, rows, 5))


@pytest.mark.parametrize("rows", [[], [(1, [3])], [(1, [3]), (2, [-4]), (3, [0])]])
def test_handles_fewer_than_k_candidates(frame, rows):
    vectors_df = frame(VECTORS_SCHEMA, *rows)
    assert_rows(top_k(vectors_df, vectors_df, 5), brute_force_top_k(rows, rows, 5))


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(frame):
    vectors = [[0.5, -0.001], [math.nan], [math.inf, 1.0], [-math.inf], [None], None]
    df = frame("v array<float>", *((vector,) for vector in vectors))
    assert_rows(df.select(quantize(col("v"), 256)), [([128, -1],), *[(None,)] * 5])


def test_nearest_embeddings_matches_reference_sql(spark, sample_dir):
    expected = run_sql(load_reference_sql(nearest_embeddings), sample_dir)
    assert_same_rows(nearest_embeddings(spark, sample_dir), expected)
