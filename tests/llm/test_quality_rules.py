"""Quality signals match a brute-force reference, and thresholds adapt to each document's group."""

import random
import re
from collections import Counter

import pytest

from hintlens.llm import queries
from hintlens.llm.quality_rules import (
    Rule,
    apply_thresholds,
    fit_thresholds,
    measure_texts,
    sketch_signals,
)
from hintlens.session import materialize
from tests.llm import samples

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_quality_signals(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeats = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def apply_quality_rules(docs_df):
    signals_df = materialize(measure_texts(docs_df))
    return apply_thresholds(signals_df, fit_thresholds(sketch_signals(signals_df)))


def test_counts_match_brute_force_on_small_vocabulary(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "b ", "ab ", "😀\n", "a\n", "#|", "\r\n", *"\n\xa0\t\x0b\x1c"]
    docs = [(n, "".join(rng.choices(parts, k=n // 2))) for n in range(300)]
    signals_df = measure_texts(samples.table(spark, docs)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert sorted(map(tuple, signals_df.collect())) == [
        (n, *brute_force_quality_signals(text)) for n, text in docs
    ]


def test_filters_low_quality_documents_from_sample_corpus(spark, medium_data):
    rows = {
        row.doc_id: row for row in queries.rule_verdicts(spark, medium_data).collect()
    }
    expected = {
        n: brute_force_quality_signals(text)
        for n, text, *_ in samples.load(medium_data, "documents")
    }
    assert {
        n: tuple(row[name] for name in COUNT_COLUMNS) for n, row in rows.items()
    } == expected
    assert not any(row.kept and row.base_failed for row in rows.values())
    labelled = [
        (quality, rows[n]) for n, quality, _ in samples.load(medium_data, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row.kept) for quality, row in labelled if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_thresholds_adapt_per_source_with_fallback_for_small_sources(spark, crowded):
    def make_symbol_heavy_text(n: int) -> str:
        return samples.make_random_text(n, 60).replace(" ", "# ", 30)

    docs = [(n, samples.make_random_text(n, 60), "en", "web") for n in range(300)]
    docs += [(n, make_symbol_heavy_text(n), "en", None) for n in range(300, 355)]
    docs += [
        (-1, make_symbol_heavy_text(1), "en", "web"),
        (-2, make_symbol_heavy_text(2), "en", "rare"),
    ]
    docs += [(-3, make_symbol_heavy_text(3), None, None)]
    rejected_df = (
        apply_quality_rules(samples.table(spark, docs))
        .filter("NOT kept")
        .select("doc_id", "failed_rules")
    )
    assert dict(rejected_df.collect()) == dict.fromkeys([-1, -2, -3], "symbols")


def test_merged_sketches_match_full_dataset_quartiles(spark):
    rules = [Rule("square", "id * id", 0, two_sided=True)]
    df = spark.range(4000).selectExpr(
        "id", "'en' lang", "'web' source", "false base_failed"
    )
    sketches = [
        sketch_signals(df.filter(predicate), rules)
        for predicate in ("id % 3 = 0", "id % 3 > 0")
    ]
    merged_bounds, full_bounds = (
        fit_thresholds(sketch, rules, reach=0).first().square
        for sketch in (sketches[0].union(sketches[1]), sketch_signals(df, rules))
    )
    assert (
        tuple(merged_bounds)
        == tuple(full_bounds)
        == pytest.approx((999**2, 2999**2), rel=0.005)
    )


def test_handles_edge_case_rows(odd):
    rows = apply_quality_rules(odd).collect()
    assert len(rows) == len(samples.make_edge_case_documents())
    for row in rows:
        assert tuple(
            row[name] for name in COUNT_COLUMNS
        ) == brute_force_quality_signals(row.text)
        assert row.kept is not row.base_failed and row.words == "mine"


def test_handles_tables_with_no_passing_documents(spark, empty):
    assert apply_quality_rules(empty).count() == 0
    assert (
        apply_quality_rules(samples.table(spark, [(1, "short")])).first().kept is False
    )
