"""Near-duplicate clusters match a brute-force pairwise comparison of full shingle sets."""

import random
from collections import Counter
from itertools import chain, combinations, pairwise

import numpy as np
import pytest

from hintlens.llm import components, near_dedup, queries
from hintlens.llm.near_dedup import keep_representatives, cluster_near_duplicates
from tests.llm import samples


def connected_components(nodes, edges) -> dict:
    members = {node: {node} for node in nodes}
    for src, dst in edges:
        if dst not in members[src]:
            merged = members[src] | members[dst]
            members.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in members.items()}


def shingles(text: str) -> set:
    words = text.encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_near_dedup(docs: list[tuple], threshold_pct: int) -> list[tuple]:
    def is_similar(left: set, right: set) -> bool:
        if not left or 100 * min(len(left), len(right)) < threshold_pct * max(
            len(left), len(right)
        ):
            return False
        overlap = len(left & right)
        return 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)

    shingle_sets = {doc_id: set(map(hash, shingles(text))) for doc_id, text, *_ in docs}
    component_ids = connected_components(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if is_similar(*map(shingle_sets.get, pair))
        ),
    )
    return sorted(
        (n, len(shingle_sets[n]), component_ids[n], n == component_ids[n])
        for n in shingle_sets
    )


def collect_duplicate_clusters(
    spark, docs: list[tuple], threshold_pct: int
) -> list[tuple]:
    clusters_df = cluster_near_duplicates(samples.table(spark, docs), threshold_pct)
    return sorted(map(tuple, clusters_df.drop("text_hash").collect()))


def test_sample_corpus_matches_brute_force(spark, medium_data):
    actual = sorted(map(tuple, queries.near_duplicates(spark, medium_data).collect()))
    assert actual == brute_force_near_dedup(samples.load(medium_data, "documents"), 85)


def test_handles_threshold_boundary_chains_casing_and_short_texts(spark):
    docs = []
    for pair in range(100):
        words = samples.make_random_text(pair, 104).split()
        docs += [" ".join(words), " ".join(words[: 88 + pair % 2])]
    words = samples.make_random_text(-777, 400).split()
    docs += [
        " ".join(words[i : i + 100])
        for i in random.Random(0).sample(range(0, 300, 5), 60)
    ]
    docs += [
        "One two",
        "one\tTWO ",
        "two one",
        "É",
        "é",
        "a b c d e",
        "a b c d",
        "a a a a a a",
        "",
    ]
    docs = list(enumerate([*docs, ""]))
    assert collect_duplicate_clusters(spark, docs, 85) == brute_force_near_dedup(
        docs, 85
    )


def make_near_duplicate_docs() -> list[tuple]:
    """Return edited copies of one text, plus second-level copies similar only to their parent."""
    copies = [
        samples.edited(samples.make_random_text(1, 150), n, n % 5) for n in range(800)
    ]
    return list(
        enumerate(
            [*copies, *(samples.edited(copies[n], 800 + n, 2) for n in range(100))]
        )
    )


@pytest.fixture
def meetings(monkeypatch) -> list:
    """Record the blocks sent to cross-block comparison, with ``partners`` and text ``count``."""

    def links_between_spy(blocked_df, *args):
        blocks.extend(blocked_df.groupBy("pool", "block", "partners").count().collect())
        return original_links_between(blocked_df, *args)

    blocks = []
    original_links_between = near_dedup._links_between
    monkeypatch.setattr(near_dedup, "_links_between", links_between_spy)
    monkeypatch.setattr(near_dedup, "LEAF_LOAD", 32)
    monkeypatch.setattr(near_dedup, "PARTNERS_PER_TASK", 5)
    return blocks


def test_large_cluster_has_bounded_blocks_and_full_recall(spark, meetings, crowded):
    docs = make_near_duplicate_docs()
    assert collect_duplicate_clusters(spark, docs, 85) == brute_force_near_dedup(
        docs, 85
    )
    assert max(block["count"] for block in meetings) <= 32


def test_copies_similar_only_to_original_skip_cross_block_comparison(spark, meetings):
    text = samples.make_random_text(1, 200)
    docs = [*((n, samples.edited(text, n, 3)) for n in range(600)), (600, text)]
    assert {
        component for _, _, component, _ in collect_duplicate_clusters(spark, docs, 85)
    } == {0}
    assert not meetings


def count_linkable(docs: list[tuple], threshold_pct: int) -> int:
    """Count documents that could meet the threshold if all their non-unique shingles overlapped."""
    shingle_sets = [shingles(text) for _, text in docs]
    doc_freq = Counter(chain.from_iterable(shingle_sets))
    sizes = [
        (len(doc), sum(doc_freq[shingle] > 1 for shingle in doc))
        for doc in shingle_sets
    ]
    return sum(
        any(
            (100 + threshold_pct) * min(shared, other_shared) >= threshold_pct * (n + m)
            for m, other_shared in sizes
        )
        for n, shared in sizes
    )


def test_prunes_documents_with_too_many_unique_shingles(spark, meetings):
    texts = [samples.edited(samples.make_random_text(1, 120), n, 2) for n in range(600)]
    docs = list(enumerate([*texts, *(f"{text} again" for text in texts[:20])]))
    assert collect_duplicate_clusters(spark, docs, 85) == brute_force_near_dedup(
        docs, 85
    )
    assert (
        sum(block["count"] for block in meetings)
        == count_linkable(docs, 85)
        < len(docs)
    )


def test_finds_pairs_when_all_documents_share_a_passage(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "LEAF_LOAD", 16)
    passage = samples.make_random_text(-1, 60)
    texts = [f"{passage} {samples.make_random_text(n + 2, 40)}" for n in range(400)]
    docs = list(
        enumerate([*texts, *(samples.edited(texts[n], n, 1) for n in range(200))])
    )
    assert collect_duplicate_clusters(spark, docs, 85) == brute_force_near_dedup(
        docs, 85
    )


def test_higher_recall_requires_more_trees():
    assert (
        near_dedup.num_trees_for_recall(1, 0.999)
        == 1
        < near_dedup.num_trees_for_recall(0.85, 0.9)
    )
    assert near_dedup.num_trees_for_recall(0.85, 0.9) < near_dedup.num_trees_for_recall(
        0.85, 0.999
    )


def test_handles_edge_case_rows(odd):
    clusters_df = cluster_near_duplicates(odd)
    component_ids = {row.doc_id: row.component_id for row in clusters_df.collect()}
    assert component_ids == {
        n: 1 if n == 2 else n
        for n, *_ in samples.make_edge_case_documents()
        if n is not None
    }
    deduped_df = keep_representatives(odd, clusters_df)
    assert "hashpartitioning(cast(" not in samples.get_executed_plan(
        deduped_df
    ), "texts are shuffled only once"
    ids = [row.doc_id for row in deduped_df.collect()]
    assert deduped_df.columns == odd.columns and ids.count(None) == 2
    assert sorted(filter(None, ids)) == sorted(set(component_ids.values()))


def test_empty_table(empty):
    assert cluster_near_duplicates(empty).count() == 0


def test_connected_components_of_chains_stars_and_random_edges(spark, monkeypatch):
    rng = random.Random(1)
    edges = [*pairwise(rng.sample(range(200), 200)), *pairwise(range(200, 400)), (7, 7)]
    edges += [(499, n) for n in range(400, 499)] * 2
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(130)]
    expected = connected_components(range(700), edges)
    assert components.local_components(700, *np.array(edges).T).tolist() == list(
        expected.values()
    )

    edges_df = samples.table(spark, edges, "a BIGINT, b BIGINT")
    monkeypatch.setattr(components, "MAX_PASSES", 20)
    actual = components.connected_components(edges_df).collect()
    assert sorted(map(tuple, actual)) == [
        pair for pair in expected.items() if pair[0] != pair[1]
    ]
    monkeypatch.setattr(components, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        components.connected_components(edges_df)


def test_plan_size_estimate_stays_bounded_across_iterations(spark):
    edges_df = samples.table(spark, list(pairwise(range(20))), "a BIGINT, b BIGINT")
    components_df = components.connected_components(edges_df)
    assert (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 1 << 63
    )
    assert sorted(map(tuple, components_df.collect())) == [
        (node, 0) for node in range(1, 20)
    ]
