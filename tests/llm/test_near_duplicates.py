"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from jointstats.llm.near_duplicates import (
    cluster_near_duplicates,
    select_representatives,
)
from jointstats.llm.queries import near_duplicates
from jointstats.llm.weighted_minhash import ConsistentSampler
from tests.comparison import assert_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_extra_columns_intact,
    make_random_text,
)


def brute_force_clusters(rows, threshold=0.8):
    """Yield (doc_id, class_id, class_size) per row using all-pairs weighted Jaccard similarity."""
    shingle_counts = []
    for _, text in rows:
        words = (text or "").lower().encode().split()
        shingle_counts.append(
            Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
        )
    doc_freq = Counter(shingle for counts in shingle_counts for shingle in counts)
    idf = {
        s: 1 - 0.5 * math.log(n) / math.log(len(rows) + 1) for s, n in doc_freq.items()
    }
    vectors = [
        {s: (1 + math.log(tf)) * idf[s] for s, tf in counts.items()}
        for counts in shingle_counts
    ]
    total_weights = [sum(vector.values()) for vector in vectors]
    shared_shingles = [
        {s for s in counts if doc_freq[s] > 1} for counts in shingle_counts
    ]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        intersection = sum(
            min(vectors[i][s], vectors[j][s])
            for s in shared_shingles[i] & shared_shingles[j]
        )
        if intersection >= threshold * (
            total_weights[i] + total_weights[j] - intersection
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    clusters = defaultdict(list)
    for label, (doc_id, _) in zip(labels, rows):
        clusters[label].append(doc_id)
    for ids in clusters.values():
        yield from (
            (doc_id, min(set(ids) - {None}, default=None), len(ids)) for doc_id in ids
        )


def edited(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return " ".join(words)


def summary(rows):
    return [(row.doc_id, row.class_id, row.class_size) for row in rows]


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(1)
    shingles = rng.integers(-(2**63), 2**63, 1500)
    sampler = ConsistentSampler(bands=400, rows=5, seed=0)
    weights = rng.uniform(0.5, 3, 1500).astype(np.float32)
    samples = sampler.samples(shingles, weights)
    for other_weights in (weights * np.float32(0.8), weights[::-1], weights[:600]):
        intersection = np.minimum(weights[: len(other_weights)], other_weights).sum()
        collision_rate = np.mean(
            samples == sampler.samples(shingles[: len(other_weights)], other_weights)
        )
        assert collision_rate == pytest.approx(
            intersection / (sum(weights) + sum(other_weights) - intersection), abs=0.04
        )


@pytest.mark.parametrize("tile_shingles", [700, 100_000])
def test_clusters_match_brute_force_for_variants_chains_and_borderline_texts(
    documents, tile_shingles
):
    base_text = make_random_text("family", 200)
    texts = [edited(base_text, n, 1 + n % 4) for n in range(60)]
    # These pairs share LSH buckets with the variants above but only match each other.
    texts += [edited(edited(base_text, f"pair {n // 2}", 5), n, 1) for n in range(30)]
    chain = [make_random_text("chain", 200)]
    for step in range(25):
        chain.append(edited(chain[-1], step, 3))
    texts += chain + [
        make_random_text("common", 150) + make_random_text(n, 25) for n in range(20)
    ]
    texts += [
        make_random_text("case", 60),
        make_random_text("case", 60).upper(),
        "too short",
        "too  short",
        "other",
    ]
    rows = list(enumerate(texts))
    actual = cluster_near_duplicates(
        documents(rows), tile_shingles=tile_shingles
    ).collect()
    assert_rows(summary(actual), brute_force_clusters(rows))
    assert {1, 2, 26} < {row.class_size for row in actual}


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS + [(5, make_random_text("hot", 80))] * 50]
)
def test_clusters_edge_case_rows_and_keeps_one_per_cluster(documents, rows):
    clustered_df = cluster_near_duplicates(documents(rows))
    actual = clustered_df.collect()
    expected = list(brute_force_clusters(rows))
    assert_rows(summary(actual), expected)
    assert_extra_columns_intact(actual)
    representatives = select_representatives(clustered_df).collect()
    assert len(representatives) == round(sum(1 / size for *_, size in expected))
    assert all(row.doc_id == row.class_id for row in representatives)


def test_job_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    actual = near_duplicates(spark, sample_dir).collect()
    assert_rows(summary(actual), brute_force_clusters(list(sample_texts.items())))
    assert all(row.is_representative == (row.doc_id == row.class_id) for row in actual)
