"""Detected leaks match a brute-force comparison of every window with every benchmark item."""

import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hintlens.llm import decontamination, queries
from hintlens.llm.decontamination import EditIndex, HammingIndex, Shingles, find_leaks
from tests.llm import samples

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
WORD_PATTERN = re.compile(rf"[^\s{re.escape(string.punctuation)}]+".encode())


def build_weighted_bag(words: list[bytes]) -> Counter:
    weights = Counter()
    for i in range(len(words) - 4):
        weights[tuple(words[i : i + 5])] += sum(map(len, words[i : i + 5]))
    return weights


def tokenize(text: str) -> list[bytes]:
    return WORD_PATTERN.findall(text.encode().lower())


def whole_match(words: list[bytes], item: list[bytes]) -> tuple | None:
    item_bag = build_weighted_bag(item)
    size = min(len(item), len(words))
    if item_bag & build_weighted_bag(words):
        windows = [
            build_weighted_bag(words[i : i + size])
            for i in range(len(words) - size + 1)
        ]
        scores = [
            (bag & item_bag).total() / (bag | item_bag).total() for bag in windows
        ]
        if max(scores) >= 0.8:
            return max(scores), scores.index(max(scores)), size
    return None


def passage_match(words: list[bytes], item: list[bytes]) -> tuple | None:
    if not build_weighted_bag(item) & build_weighted_bag(words):
        return None
    matches = filter(
        None, (whole_match(words, item[i : i + 13]) for i in range(len(item) - 12))
    )
    return min(matches, key=lambda match: (-match[0], match[1]), default=None)


def edited_match(words: list[bytes], item: list[bytes]) -> tuple | None:
    max_edits, candidates = len(item) // 5, []
    if len(item) < 5 or sum(word in item for word in words) < len(item) - max_edits:
        return None
    for start in range(len(words) - len(item) + max_edits + 1):
        costs = list(range(len(item) + 1))
        for size, word in enumerate(words[start : start + len(item) + max_edits], 1):
            prev, costs = costs, [size]
            for i, item_word in enumerate(item):
                costs.append(
                    min(prev[i] + (word != item_word), prev[i + 1] + 1, costs[i] + 1)
                )
            candidates.append((costs[-1], start, size))
    edits, start, size = min(candidates)
    return (1 - edits / len(item), start, size) if edits <= max_edits else None


MATCHERS = (whole_match, edited_match, passage_match)


def find_expected_leaks(
    text: str, items: list[tuple], matchers: tuple = MATCHERS
) -> list[tuple]:
    words, leaks = tokenize(text), []
    for item_id, item in items:
        if match := next(
            filter(None, (matcher(words, tokenize(item)) for matcher in matchers)), None
        ):
            leaks.append((item_id, pytest.approx(match[0]), *match[1:]))
    return leaks


def collect_leaked_item_ids(
    spark, texts: list[str], items: list[tuple]
) -> list[list[int]]:
    docs_df = samples.table(spark, list(enumerate(texts)))
    rows = find_leaks(docs_df, samples.table(spark, items, BENCHMARK_SCHEMA)).collect()
    return [[leak.item_id for leak in row.leaks] for row in sorted(rows)]


@pytest.mark.parametrize("index_bytes", [decontamination.INDEX_BYTES, 2000])
def test_detects_exact_edited_and_partial_leaks(spark, monkeypatch, index_bytes):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", index_bytes)
    items = [(n, samples.make_random_text(n, 5 + 9 * n)) for n in range(12)] + [
        (12, "la di " * 10)
    ]
    texts = ["la di " * 40, items[0][1] + "\n" + items[3][1] + " " + items[0][1]]
    for n, item in items:
        words = item.split()
        variants = [samples.edited(item, n, edits) for edits in range(3)]
        variants += [
            f'"{", ".join(words).upper()}"',
            " ".join(words[2:]),
            " ".join(words[:-12]),
        ]
        prefix, suffix, half = (
            samples.make_random_text(100 + n, 30),
            samples.make_random_text(200, n),
            len(words) // 2,
        )
        texts += [f"{prefix} {variant} {suffix}" for variant in variants]
        texts += [variants[-2], " ".join(words[:half]), " ".join(words[half:])]
    docs_df = samples.table(spark, list(enumerate(texts)))
    rows = find_leaks(docs_df, samples.table(spark, items, BENCHMARK_SCHEMA)).collect()
    whole_matches = [
        row for row in rows if find_expected_leaks(row.text, items, (whole_match,))
    ]
    assert (
        len(rows) == len(texts)
        and 50 < sum(row.contaminated for row in whole_matches) < 90
    )
    assert len(whole_matches) < sum(row.contaminated for row in rows) < len(rows)
    for row in rows:
        assert list(map(tuple, row.leaks)) == find_expected_leaks(row.text, items)


def test_flags_thirteen_word_overlap_but_not_eight(spark):
    item = samples.make_random_text(1, 54)
    prefix = samples.make_random_text(2, 30)
    suffix = samples.make_random_text(3, 30)
    passages = [item.split()[i : i + size] for size in (13, 8) for i in range(42)]
    texts = [" ".join([prefix, *passage, suffix]) for passage in passages]
    assert collect_leaked_item_ids(spark, texts, [(7, item)]) == [[7]] * 42 + [[]] * 42


@pytest.mark.parametrize("edits", [1, 2])
def test_edited_copies_are_found_at_every_item_length(spark, edits):
    items = [(n, samples.make_random_text(n, n)) for n in range(5 * edits, 61)]
    texts, expected = [], []
    # Synthetic edits: substitute, delete or insert a word.
    for n, item in items:
        for num_deleted, inserted in [(1, ["x"]), (1, []), (0, ["x"])]:
            words = item.split()
            for i in [n * k // (edits + 1) for k in range(edits, 0, -1)]:
                words[i : i + num_deleted] = inserted
            texts += [
                " ".join(words),
                " ".join([samples.make_random_text(100, 9), *words, "the end"]),
            ]
            expected += [[n], [n]]
    assert collect_leaked_item_ids(spark, texts, items) == expected


def test_edit_index_matches_brute_force_on_small_vocabulary(monkeypatch):
    monkeypatch.setattr(decontamination, "_WORDS_ALIGNED_AT_ONCE", 500)
    rng = np.random.default_rng(0)
    items = [" ".join(rng.choice(list("abc"), n % 20)) for n in range(40)]
    texts = [" ".join(rng.choice(list("abc"), n % 30)) for n in range(60)]
    index = EditIndex(Shingles.of(pa.array(items)), 0.8)
    actual = {
        match[:2]: match[2:] for match in index.search(Shingles.of(pa.array(texts)))
    }
    assert len(actual) > 100
    for text_idx, item_idx in np.ndindex(len(texts), len(items)):
        expected = edited_match(tokenize(texts[text_idx]), tokenize(items[item_idx]))
        assert actual.get((text_idx, item_idx)) == (
            expected and pytest.approx(expected)
        )


def test_sample_corpus_is_searched_without_a_shuffle(spark, medium_data):
    items = samples.load(medium_data, "benchmark")
    docs = samples.load(medium_data, "documents")
    expected = {
        (n, item_id) for n, text, *_ in docs for item_id, item in items if item in text
    }
    result_df = queries.benchmark_leaks(spark, medium_data)
    leaks = [(row.doc_id, leak) for row in result_df.collect() for leak in row.leaks]
    assert (
        expected
        and {(n, leak.item_id) for n, leak in leaks if leak.similarity == 1} == expected
    )
    assert "Exchange" not in samples.get_executed_plan(result_df)


@pytest.mark.parametrize("radius", [0, 4, 19])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(1 << 60, size=300)
    sizes = rng.integers(1, 3, 300)
    flipped_bits = [rng.choice(60, radius + n % 2, replace=False) for n in range(300)]
    probes = indexed ^ np.array([(1 << bits).sum() for bits in flipped_bits])
    is_match = (np.bitwise_count(probes[:, None] ^ indexed) <= radius) & (
        sizes[:, None] == sizes
    )
    actual = HammingIndex(indexed, sizes, radius).within_radius(probes, sizes)
    assert list(map(list, actual)) == np.argwhere(is_match).tolist()


def test_handles_edge_case_rows_and_items(spark, odd):
    last_lines = " ".join(samples.make_random_text(seed, 12) for seed in (3098, 3099))
    items = [(1, None), (2, ""), (3, "123"), (4, last_lines), (4, last_lines)]
    items.append((None, samples.make_random_text(2, 20)))
    rows = find_leaks(
        odd,
        samples.add_conflicting_columns(samples.table(spark, items, BENCHMARK_SCHEMA)),
    ).collect()
    assert len(rows) == len(samples.make_edge_case_documents()) and {
        row.item for row in rows
    } == {"mine"}
    leaks = {
        row.doc_id: list(map(tuple, row.leaks)) for row in rows if row.contaminated
    }
    assert leaks == {6: [(4, 1, 35_976, 24)], None: [(None, 1, 0, 20)]}


def test_empty_tables(spark, odd, empty):
    assert (
        find_leaks(odd, samples.table(spark, [], BENCHMARK_SCHEMA))
        .filter("contaminated")
        .count()
        == 0
    )
    assert (
        find_leaks(
            empty, samples.table(spark, [(1, "a b c d e")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
