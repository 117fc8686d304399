"""Winnowing removes the same lines as a brute-force comparison of line runs of every length."""

import random
from collections import Counter

import pytest

from hintlens.llm import queries
from hintlens.llm.line_dedup import remove_repeated_runs
from tests.llm import samples

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"


def brute_force_line_dedup(
    docs: list[tuple], min_lines: int = 3, min_chars: int = 100, min_documents: int = 10
) -> dict:
    seen, cleaned, doc_freq = set(), {}, Counter()
    for _, text, *_ in docs:
        doc_freq.update({(line.strip(WHITESPACE_CHARS),) for line in text.split("\n")})
    for doc_id, text, *_ in sorted(docs):
        raw_lines = text.split("\n")
        positions = [
            i for i, line in enumerate(raw_lines) if line.strip(WHITESPACE_CHARS)
        ]
        lines, removed = [
            raw_lines[i].strip(WHITESPACE_CHARS) for i in positions
        ], set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                is_long = len(run) >= min_lines or sum(map(len, run)) >= min_chars
                if run in seen and (is_long or doc_freq[run] >= min_documents):
                    removed.update(
                        range(positions[start], [*positions, len(raw_lines)][end])
                    )
                seen.add(run)
        cleaned_text = "\n".join(
            line for i, line in enumerate(raw_lines) if i not in removed
        )
        cleaned[doc_id] = cleaned_text, len(removed.intersection(positions))
    return cleaned


def collect_dedup_results(df) -> dict:
    return {row.doc_id: (row.text, row.removed_lines) for row in df.collect()}


# With 150 documents, min_documents=151 is never reached, so those cases test winnowing alone.
@pytest.mark.parametrize(
    ("min_lines", "min_chars", "min_documents"),
    [(3, 100, 151), (5, 30, 151), (1, 100, 151), (3, 100, 10), (3, 100, 80)],
)
def test_matches_brute_force_with_few_distinct_lines(
    spark, min_lines, min_chars, min_documents
):
    rng = random.Random(min_lines)
    lines = ["", " \r", "a", " a\t", "b", "c", "é" * 14, "d" * 29, "e" * 70, "f" * 100]
    docs = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(0, 14)))) for n in range(150)
    ]
    deduped_df = remove_repeated_runs(
        samples.table(spark, docs), min_lines, min_chars, min_documents
    )
    assert collect_dedup_results(deduped_df) == brute_force_line_dedup(
        docs, min_lines, min_chars, min_documents
    )


def test_deduplicates_short_line_shared_by_ten_documents(spark):
    common = [(n, f"top {n}\nShare this page\nend {n}") for n in range(10)]
    rare = [(n, f"Yes.\nmiddle {n}\nYes.") for n in range(10, 19)]
    expected = {n: (text, 0) for n, text in common + rare}
    expected |= {n: (f"top {n}\nend {n}", 1) for n in range(1, 10)}
    assert (
        collect_dedup_results(
            remove_repeated_runs(samples.table(spark, common + rare + rare))
        )
        == expected
    )


def test_sample_corpus_matches_brute_force(spark, medium_data):
    expected = brute_force_line_dedup(samples.load(medium_data, "documents"))
    assert (
        collect_dedup_results(queries.deduplicated_lines(spark, medium_data))
        == expected
    )
    assert any(removed for _, removed in expected.values())


def test_detects_repeated_run_whose_lines_first_occur_separately(spark):
    docs = [(1, "a\nx\nb\ny\nc"), (2, "a\nb\nc"), (3, "top\na\n\nb\nc\nend\na")]
    assert collect_dedup_results(remove_repeated_runs(samples.table(spark, docs))) == {
        1: (docs[0][1], 0),
        2: (docs[1][1], 0),
        3: ("top\nend\na", 3),
    }


def test_handles_edge_case_rows(odd):
    deduped_df = remove_repeated_runs(odd)
    expected = [
        (n, "" if n == 2 else text, *rest)
        for n, text, *rest in samples.make_edge_case_documents()
    ]
    rows = deduped_df.collect()
    assert Counter(row[:4] for row in rows) == Counter(expected)
    assert deduped_df.columns == odd.columns and {row.lines for row in rows} == {"mine"}


def test_deduplicates_line_repeated_many_times(spark):
    docs_df = samples.table(spark, [(1, "\n".join(["again"] * 20_000))])
    assert collect_dedup_results(remove_repeated_runs(docs_df)) == {
        1: ("again", 19_999)
    }


def test_empty_table(empty):
    assert remove_repeated_runs(empty).count() == 0
