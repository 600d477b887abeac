"""Test shard balance, slot assignment and edge cuts."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from jointstats.llm.queries import document_shards
from jointstats.llm.sharding import assign_shards, write_shards
from tests.comparison import assert_rows
from tests.llm.texts import assert_extra_columns_intact


@pytest.fixture
def place(frame, clashing):
    """Return a helper that assigns (id, weight, links) rows to four shards and validates slots."""

    def assign_and_validate(rows, **options):
        df = clashing(frame("id long, weight long, links array<long>", *rows))
        result = assign_shards(df, col("weight"), col("links"), 4, **options).collect()
        assert_rows([row[:3] for row in result], rows)
        assert_contiguous_slots(result)
        assert_extra_columns_intact(result)
        return result

    return assign_and_validate


def assert_contiguous_slots(rows):
    counts = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard, count in counts.items() for slot in range(count)
    ]
    assert_rows([(row.shard, row.slot) for row in rows], expected_slots)


def get_shard_sizes(rows, size_col, num_shards):
    return [
        sum(row[size_col] for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]


def test_splits_oversized_group_and_colocates_small_groups(place):
    rows = [(n, 10, [-1]) for n in range(1000)]
    rows += [(n, 5 + n % 11, [n // 3 if n < 1600 else n]) for n in range(1000, 3000)]
    result = place(rows)
    sizes = get_shard_sizes(result, "weight", 4)
    assert all(abs(size - sum(sizes) / 4) <= 15 for size in sizes)
    shards_by_link = defaultdict(set)
    for row in result:
        shards_by_link[row.links[0]].add(row.shard)
    assert len(shards_by_link.pop(-1)) == 2
    assert sum(len(shards) > 1 for shards in shards_by_link.values()) <= 10


def test_reduces_edge_cut_when_shards_are_at_capacity(place):
    rng = random.Random(0)
    edges = [
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(1000) for _ in range(4)
    ]
    rows = [
        (n, 1, [edge_id for edge_id, edge in enumerate(edges) if n in edge])
        for n in range(1000)
    ]
    result = place(rows, slack=0.04, max_passes=5)
    shard_by_id = {row.id: row.shard for row in result}
    # A random assignment cuts about two thirds of the edges.
    assert sum(shard_by_id[src] != shard_by_id[dst] for src, dst in edges) < 0.2 * len(
        edges
    )
    assert max(get_shard_sizes(result, "weight", 4)) <= 260


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None), (1, -3, [None]), (1, -3, [None]), (2, 0, [])]]
)
def test_invalid_weights_default_to_one_and_null_links_are_ignored(place, rows):
    assert sorted(row.shard for row in place(rows)) == list(range(len(rows)))


def test_write_shards_orders_rows_by_slot_across_files(frame, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = random.Random(0).sample([(n % 2, n // 2) for n in range(400)], 400)
    write_shards(frame("shard int, slot long", *rows), str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    assert len(files) > 1
    assert pq.read_table(files)["slot"].to_pylist() == list(range(200))


def test_document_shards_balances_bytes_and_colocates_duplicates(
    spark, sample_dir, sample_texts
):
    result = document_shards(spark, sample_dir).collect()
    encoded_texts = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    expected = [
        (n, len(text) + 1, zlib.crc32(text), "bytes")
        for n, text in encoded_texts.items()
    ]
    assert_rows([row[:4] for row in result], expected)
    assert_contiguous_slots(result)
    sizes = get_shard_sizes(result, "size", 8)
    assert all(
        abs(size - sum(sizes) / 8) <= max(row.size for row in result) for size in sizes
    )
    assert len({(encoded_texts[row.doc_id], row.shard) for row in result}) == len(
        set(encoded_texts.values())
    )
