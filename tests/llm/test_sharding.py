"""Shards cover every document exactly once, are balanced by size and form k-d tree cells."""

import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from hintlens.llm import queries
from hintlens.llm.sharding import assign_shards, write_shards
from tests.llm import samples


def get_shard_sizes(rows: list) -> list[int]:
    """Return each shard's size in bytes, after asserting that its slots are contiguous."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return [sum(row.size for row in shards[shard]) for shard in range(max(shards) + 1)]


def test_sample_corpus_shards_are_complete_and_balanced(spark, medium_data):
    rows = queries.shard_manifest(spark, medium_data).collect()
    texts = {n: text.encode() for n, text, *_ in samples.load(medium_data, "documents")}
    expected = [
        (n, len(text) + 1, zlib.crc32(text), "bytes") for n, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    shard_sizes = get_shard_sizes(rows)
    assert shard_sizes == pytest.approx([sum(shard_sizes) / 8] * 8, rel=0.06)


def test_balances_shards_when_duplicates_skew_one_source(spark, crowded):
    docs = [(n, "same" if n % 3 else f"{n % 450:04d}", "en", "web") for n in range(900)]
    rows = assign_shards(samples.table(spark, docs), target_bytes=1500).collect()
    assert get_shard_sizes(rows) == pytest.approx([1500] * 3, abs=10)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert shards_per_text.pop("same") > 1 and set(shards_per_text.values()) == {1}


def test_splits_along_widest_dimension(spark, tmp_path):
    grid = [(8 * x + y, f"{x}{y}", x, 1000.0 * y) for x in range(8) for y in range(8)]
    docs_df = samples.table(spark, grid, "doc_id BIGINT, text STRING, x INT, y DOUBLE")
    write_shards(
        assign_shards(docs_df, 4, dimensions=["x", "y"]), str(tmp_path / "shards")
    )
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert len(rows) == 64
    assert all(row.shard == 2 * (row.x >= 4) + (row.y >= 4000) for row in rows)
    pairs = (pair for pair in combinations(rows, 2) if pair[0].shard == pair[1].shard)
    assert all(
        (left.slot < right.slot) == (left.doc_id < right.doc_id)
        for left, right in pairs
    )


def test_handles_edge_case_rows(odd):
    rows = assign_shards(odd, 3).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        set(samples.make_edge_case_documents())
    )
    assert all(row.size == len((row.text or "").encode()) + 1 for row in rows)
    assert len(get_shard_sizes(rows)) <= 3 and {row.unit for row in rows} == {"mine"}


def test_empty_table(empty):
    assert assign_shards(empty, 2).count() == assign_shards(empty).count() == 0
