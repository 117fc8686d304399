"""Tests for language identification: held-out accuracy, n-gram backoff order and edge cases."""

import zlib

import pyarrow as pa
import pytest

from hintlens.llm import language, queries
from tests.llm import samples


def test_predicts_language_of_held_out_documents(spark, medium_data):
    labels = {row[0]: row[2] for row in samples.load(medium_data, "documents")}
    rows = queries.document_languages(spark, medium_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_backs_off_from_known_words_to_shorter_ngrams(spark):
    rows = [(1, "kakaka kakakaka zzzz " * 9, "k"), (2, "zzzzz zzzzzz mo " * 9, "z")]
    model = language.fit_languages(samples.table(spark, rows))
    texts = [
        "ZZZZ!",
        "zzzzzzzzz",
        "kakakakaka",
        "qqakqq",
        "qmq",
        "qqq",
        "mo " + "kakaka " * 5,
    ]
    predictions = model.predict(pa.array(texts)).to_pylist()
    assert [row["lang_pred"] for row in predictions] == [
        "k",
        "z",
        "k",
        "k",
        "z",
        "k",
        "k",
    ]
    assert predictions[-1]["score"] > 0.99 > predictions[-2]["score"]


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out = [n for n in range(30) if zlib.crc32(b"%d" % n) % 5 == 0]
    rows = [
        (n, "secret", "xx") if n in held_out else (n, "plain", "en") for n in range(30)
    ]
    samples.save(tmp_path, "documents", rows)
    predictions = queries.document_languages(spark, str(tmp_path)).collect()
    assert held_out and {row.lang_pred for row in predictions} == {"en"}


def test_downsampling_preserves_rare_languages(spark):
    rows = [
        (n, samples.make_random_text(n, 1, "abcdefgh") + "a" * 6, "big")
        for n in range(2000)
    ]
    docs_df = samples.table(spark, [*rows, (-1, "zyx", "small")])
    sampled_model = language.fit_languages(docs_df, 20)
    full_model = language.fit_languages(docs_df)
    assert sampled_model.languages == ["big", "small"]
    assert len(sampled_model.features) < len(full_model.features) / 5


def test_handles_edge_case_rows(odd):
    rows = language.identify_languages(odd, language.fit_languages(odd)).collect()
    assert len(rows) == len(samples.make_edge_case_documents())
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ("en", "de") and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
        assert row.words == "mine"


def test_empty_training_set_predicts_undetermined(odd, empty):
    model = language.fit_languages(empty)
    assert {
        row.lang_pred for row in language.identify_languages(odd, model).collect()
    } == {"und"}
    assert language.identify_languages(empty, model).count() == 0


def test_rejects_oversized_model(odd, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_ROWS", 10)
    with pytest.raises(ValueError, match="min_frequency"):
        language.fit_languages(odd)
