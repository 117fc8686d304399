"""Word-based language identification with backoff to progressively shorter character n-grams.

A word in the model's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its known n-grams, using the longest length with a
match. A feature missing from a language gets a fixed low frequency. See Jauhiainen, Lindén and
Jauhiainen (2016), "HeLI, a Word-Based Backoff Method for Language Identification".

A word is a whitespace-delimited token, lowercased and stripped of non-letter characters.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, pmod, xxhash64
from xxhash import xxh3_64_intdigest

from hintlens.llm.batches import (
    broadcast_kernel,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    readable,
    struct_array,
    slice_texts,
)
from hintlens.llm.corpus import with_struct_fields
from hintlens.llm.shingles import window_hashes
from hintlens.operators.skew import lookup_join
from hintlens.session import materialize, materialize_with_metrics

UNDETERMINED = "und"
# Feature levels in backoff order: 0 is the whole word, the others are n-gram lengths.
BACKOFF = (0, 5, 4, 3, 2, 1)
# An unseen feature is assigned the minimum retained frequency divided by this factor.
UNSEEN_PENALTY = 10

# Larger models are rejected because each task holds a copy in memory.
MAX_LANGUAGES = 500
MAX_MODEL_ROWS = 10_000_000


@dataclass(frozen=True)
class LanguageModel:
    """A sparse feature-by-language matrix of log frequencies, relative to an unseen feature."""

    languages: list[str]
    features: pd.Index
    offsets: np.ndarray
    language: np.ndarray
    gain: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language ``lang_pred`` and confidence ``score`` for each text."""
        words, token_ids, text_idx = _tokenize(texts)
        has_letter = pc.binary_length(words).to_numpy() > 0
        n_words = np.bincount(text_idx, has_letter[token_ids], len(texts))
        labels = np.array([*self.languages, UNDETERMINED], object)
        label_idx = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        if self.languages:
            word_scores = self._word_scores(words)
            totals = np.array(
                [
                    np.bincount(text_idx, row[token_ids], len(texts))
                    for row in word_scores
                ]
            )
            # Words in a text are not independent, so divide by the square root of the word count.
            odds = np.exp(
                (totals - totals.max(axis=0)) / np.sqrt(np.maximum(n_words, 1))
            )
            label_idx = np.where(n_words > 0, totals.argmax(axis=0), -1)
            score = np.where(n_words > 0, 1 / odds.sum(axis=0), 0.0)
        return struct_array(
            lang_pred=pa.array(labels[label_idx], pa.string()), score=score
        )

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        """Return a score matrix with one row per language and one column per word."""
        scores = np.zeros((len(self.languages), len(words)), np.float32)
        unscored = np.flatnonzero(pc.binary_length(words).to_numpy())
        for level in BACKOFF:
            keys, word_idx = _extract_features(words.take(unscored), level)
            rows = self.features.get_indexer(keys)
            rows, word_idx = rows[rows >= 0], word_idx[rows >= 0]
            match_counts = np.bincount(word_idx, minlength=len(unscored))
            row_lengths = self.offsets[rows + 1] - self.offsets[rows]
            entry_idx = concat_ranges(self.offsets[rows], row_lengths)
            word_idx = np.repeat(word_idx, row_lengths)
            contributions = (self.gain[entry_idx] / match_counts[word_idx]).astype(
                np.float32
            )
            np.add.at(
                scores.ravel(),
                self.language[entry_idx] * len(words) + unscored[word_idx],
                contributions,
            )
            unscored = unscored[match_counts == 0]
        return scores


def fit_languages(
    labelled: DataFrame,
    documents_per_language: int = 10_000,
    min_frequency: float = 1e-5,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    Each language is fitted on about ``documents_per_language`` whole texts, sampled by a hash of
    ``doc_id`` and text, or on all its texts if it has fewer. Only features whose relative frequency
    within their level is at least ``min_frequency`` are retained, so each language has at most
    ``1 / min_frequency`` features per level.
    """
    labelled = labelled.select("doc_id", "lang", "text").where("lang IS NOT NULL")
    with_counts = lookup_join(labelled, labelled.groupBy("lang").count(), ["lang"])
    is_sampled = pmod(xxhash64("doc_id", "text"), col("count")) < documents_per_language
    sample = with_counts.where(is_sampled).select(
        "lang", readable("text").alias("text")
    )

    partial_counts = sample.mapInArrow(
        _count_features, "lang STRING, level INT, key BIGINT, n BIGINT"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "level", "key").agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang", "level").agg(F.sum("n").alias("total"))
    frequency = col("n") / col("total")
    gain = log(frequency * UNSEEN_PENALTY / min_frequency).cast("float").alias("gain")
    frequent = lookup_join(counts, totals, ["lang", "level"]).where(
        frequency >= min_frequency
    )
    features, metrics = materialize_with_metrics(
        frequent.select("key", "lang", gain), rows="count(*)"
    )
    if metrics["rows"] > MAX_MODEL_ROWS:
        raise ValueError(
            f"{metrics['rows']} frequent features are too many: raise min_frequency"
        )

    table = features.toArrow().sort_by("key")
    languages = sorted(table["lang"].unique().to_pylist())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {len(languages)} values, but {MAX_LANGUAGES} can be learned"
        )
    keys, row_lengths = np.unique(table["key"].to_numpy(), return_counts=True)
    lang_idx = pc.index_in(table["lang"], pa.array(languages, pa.string())).cast(
        pa.int64()
    )
    return LanguageModel(
        languages,
        pd.Index(keys),
        lengths_to_offsets(row_lengths),
        lang_idx.to_numpy(),
        table["gain"].to_numpy(),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its confidence ``score`` (0 to 1) to every row, without a shuffle.

    Predictions use the full ``text`` and no other column. The result is ``und`` with a score of 0
    if the text is null or has no letters, or if the model is empty. Ties go to the language that
    sorts first by name.
    """
    kernel = broadcast_kernel(docs.sparkSession, model.predict)
    return with_struct_fields(
        docs, map_texts("text", kernel, "lang_pred STRING, score DOUBLE")
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the normalized vocabulary, plus each token's vocabulary index and text index."""
    tokens = pc.utf8_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    words = pc.replace_substring_regex(pc.utf8_lower(encoded.dictionary), r"\PL+", "")
    text_idx = np.repeat(np.arange(len(texts)), tokens.value_lengths().to_numpy())
    return words, encoded.indices.to_numpy(), text_idx


def _extract_features(words: pa.Array, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes for one backoff level and the source word index of each."""
    word_list = words.to_numpy(zero_copy_only=False).tolist()
    if level == 0:
        keys = np.fromiter(
            map(xxh3_64_intdigest, map(str.encode, word_list)), np.uint64
        )
        return keys.view(np.int64), np.arange(len(words))
    # Pad each word with spaces so that multi-character n-grams capture word boundaries.
    padding = " " if level > 1 else ""
    code_points = np.frombuffer(
        (padding + (2 * padding).join(word_list) + padding).encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(words).to_numpy() + 2 * len(padding)
    ngram_counts = np.maximum(lengths - level + 1, 0)
    keys = window_hashes(code_points, level)[
        concat_ranges(lengths_to_offsets(lengths)[:-1], ngram_counts)
    ]
    return keys.view(np.int64), np.repeat(np.arange(len(words)), ngram_counts)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for row_slice in slice_texts(texts):
                words, token_ids, _ = _tokenize(texts[row_slice])
                nonempty_idx = np.flatnonzero(pc.binary_length(words).to_numpy())
                words = words.take(nonempty_idx)
                word_counts = np.bincount(token_ids)[nonempty_idx]
                for level in BACKOFF:
                    keys, word_idx = _extract_features(words, level)
                    feature_idx, keys = pd.factorize(keys)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(keys)),
                            "level": np.full(len(keys), level, np.int32),
                            "key": keys,
                            "n": np.bincount(feature_idx, word_counts[word_idx]).astype(
                                np.int64
                            ),
                        }
                    )
