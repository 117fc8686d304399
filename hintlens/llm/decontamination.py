"""Detects benchmark items in documents, including lightly edited copies.

A document leaks an item if a window of the same length has sufficiently similar shingles, measured
by weighted Jaccard similarity. Each occurrence of a shingle is weighted by the byte length of its
words, so runs of short common words contribute little. Every *passage* of an item (any 13
consecutive words) is indexed the same way, so partial copies are detected too.

1. Prune windows that overlap too little with the shingles of items of the same size to match any
   of them. This prefix-sum filter has no false negatives and leaves very few candidates.
2. Compute a SimHash fingerprint for each candidate (Charikar, 2002).
3. Split fingerprints into blocks. Two fingerprints within the Hamming radius must be close in some
   block, so probing every block finds all such items (Norouzi, Punjani and Fleet, 2012).
4. Verify each item within the radius by computing the exact similarity.

Changing one word changes five shingles, which may be all the shingles of a short item. Whole items
are therefore also compared by word-level edit distance at the same threshold: see
:class:`EditIndex`.

The benchmark index is broadcast, so documents are searched without a shuffle.
"""

import math
import string
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    pmod,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from hintlens.llm.batches import (
    broadcast_kernel,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    readable,
)
from hintlens.llm.corpus import document_key, unique_column_name
from hintlens.llm.shingles import SHINGLE_WORDS, Words, window_hashes
from hintlens.operators.skew import lookup_join
from hintlens.session import materialize, materialize_with_metrics

BLOCKS = 5
BLOCK_BITS = 12
# At a similarity of 0.8, about 9 of the 60 bits differ; more than 19 differ in 1 of 3,000 cases.
RADIUS = 19
# Long enough that texts are unlikely to share a passage by chance.
PASSAGE_WORDS = 13

# Approximate benchmark bytes per index. Larger benchmarks are partitioned, with one pass per index.
INDEX_BYTES = 4 << 20

_SLICE_BYTES = 1 << 20
_PROBED_AT_ONCE = 256
_WORDS_ALIGNED_AT_ONCE = 1 << 18
_NO_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_LEAKS = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "similarity": pa.float64(),
            "first_word": pa.int64(),
            "n_words": pa.int64(),
        }
    )
)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, radius: int = RADIUS
) -> DataFrame:
    """Add ``leaks`` and ``contaminated`` columns to ``docs``.

    ``leaks`` holds the best-matching window for each leaked item, sorted by ``item_id``, with its
    ``similarity``, zero-based ``first_word`` and ``n_words``. Ties go to the earliest window. The
    first of these metrics to reach the ``similarity`` threshold is reported: shingle similarity to
    the whole item; one minus the word-level edit distance divided by the item's word count; shingle
    similarity to a passage. A text shorter than an item or passage is treated as a single window.

    ASCII case and punctuation are ignored. Texts and items that are null or have fewer than five
    words have no shingles and never match. Items are deduplicated, and an empty benchmark marks no
    rows as contaminated.
    """
    items = benchmark.select(
        col("item_id").cast("bigint"), readable("text").alias("text")
    )
    items, metrics = materialize_with_metrics(
        items.distinct(), size="sum(octet_length(text) + 8)"
    )
    num_passes = math.ceil((metrics["size"] or 1) / INDEX_BYTES)

    def build_search_column(partition_id: int) -> Column:
        partition = items.where(
            pmod(xxhash64("item_id", "text"), num_passes) == partition_id
        ).toArrow()
        kernel = broadcast_kernel(
            docs.sparkSession, ItemIndex(partition, similarity, radius).search
        )
        return map_texts(
            "text", kernel, from_arrow_type(_LEAKS).simpleString(), _SLICE_BYTES
        )

    if num_passes == 1:
        docs = docs.withColumn("leaks", sort_array(build_search_column(0)))
    else:
        docs = _run_searches(docs, map(build_search_column, range(num_passes)))
    return docs.withColumn("contaminated", F.size("leaks") > 0)


def _run_searches(docs: DataFrame, searches: Iterator[Column]) -> DataFrame:
    """Run searches sequentially, materialize only their matches, and join those to ``docs``."""
    join_key = unique_column_name(docs)
    keyed_docs = docs.withColumn(join_key, document_key()).drop("leaks")
    matches = [
        materialize(
            keyed_docs.select(join_key, leaks.alias("leaks")).select(
                join_key, explode("leaks")
            )
        )
        for leaks in searches
    ]
    leaks_by_doc = (
        reduce(DataFrame.union, matches).groupBy(join_key).agg(collect_set("col"))
    )
    joined = lookup_join(
        keyed_docs, leaks_by_doc.toDF(join_key, "leaks"), [join_key], "left"
    ).drop(join_key)
    return joined.withColumn("leaks", sort_array(coalesce("leaks", array())))


class Shingles(NamedTuple):
    """Shingle hashes and weights for a batch of texts, in order, with per-text start offsets.

    ``words`` and ``word_offsets`` hold the hashes of individual words in the same layout.
    """

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    words: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Shingles":
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        words = Words.split(text.translate(_NO_PUNCTUATION) for text in raw_texts)
        starts, counts = words.shingle_starts(SHINGLE_WORDS)
        byte_offsets = lengths_to_offsets(words.lengths())
        weights = byte_offsets[starts + SHINGLE_WORDS] - byte_offsets[starts]
        word_hashes = words.hashes()
        hashes = window_hashes(word_hashes, SHINGLE_WORDS)[starts]
        return cls(
            hashes,
            weights,
            lengths_to_offsets(counts),
            word_hashes,
            lengths_to_offsets(words.counts),
        )

    def simhashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute each window's SimHash using prefix sums over the shingles the windows cover."""
        num_bounds = len(self.hashes) + 1
        coverage = np.cumsum(
            np.bincount(starts, minlength=num_bounds)
            - np.bincount(ends, minlength=num_bounds)
        )
        covered_idx = np.flatnonzero(coverage)
        hashes = self.hashes[covered_idx].view(np.int64)
        weights = self.weights[covered_idx]
        starts = np.searchsorted(covered_idx, starts)
        ends = np.searchsorted(covered_idx, ends)
        fingerprints = np.zeros(len(starts), np.int64)
        for bit in range(BLOCKS * BLOCK_BITS):
            prefix_sums = lengths_to_offsets(
                np.where(hashes >> bit & 1, weights, -weights)
            )
            fingerprints |= (prefix_sums[ends] > prefix_sums[starts]).astype(
                np.int64
            ) << bit
        return fingerprints

    def similarity(self, span: slice, other: "Shingles", other_span: slice) -> float:
        """Return the weighted Jaccard similarity of two spans of shingles."""
        signed_weights = np.concatenate(
            [self.weights[span], -other.weights[other_span]]
        )
        hashes = np.concatenate([self.hashes[span], other.hashes[other_span]])
        l1_distance = np.abs(
            np.bincount(np.unique(hashes, return_inverse=True)[1], signed_weights)
        ).sum()
        total_weight = np.abs(signed_weights).sum()
        return float((total_weight - l1_distance) / (total_weight + l1_distance))


class HammingIndex:
    """Finds all fingerprints of the same size class within ``radius`` bits of a query."""

    def __init__(self, fingerprints: np.ndarray, sizes: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        keys = self._keys(fingerprints, sizes).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.owners = order // BLOCKS
        flip_masks = np.arange(1 << BLOCK_BITS)
        self.flips = flip_masks[np.bitwise_count(flip_masks) <= radius // BLOCKS]

    def within_radius(
        self, fingerprints: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the (query index, entry index) pairs within the radius, in sorted order."""
        for batch_start in range(0, len(fingerprints), _PROBED_AT_ONCE):
            batch = slice(batch_start, batch_start + _PROBED_AT_ONCE)
            probes = (
                self._keys(fingerprints[batch], sizes[batch])[:, :, None] ^ self.flips
            )
            probe_idx, key_idx = _find_matching_indices(self.keys, probes.ravel())
            query_idx = batch_start + probe_idx // probes[0].size
            entry_idx = self.owners[key_idx]
            in_radius = (
                np.bitwise_count(fingerprints[query_idx] ^ self.fingerprints[entry_idx])
                <= self.radius
            )
            yield from sorted(
                set(zip(query_idx[in_radius].tolist(), entry_idx[in_radius].tolist()))
            )

    @staticmethod
    def _keys(fingerprints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        blocks = np.arange(BLOCKS)
        block_values = (
            fingerprints[:, None] >> blocks * BLOCK_BITS & (1 << BLOCK_BITS) - 1
        )
        return (sizes[:, None] * BLOCKS + blocks) << BLOCK_BITS | block_values


class SortedHashes:
    """A sorted array of hashes, optimized for lookups that mostly miss."""

    def __init__(self, hashes: np.ndarray):
        # A bitmap of hash prefixes rejects nearly all misses without a binary search.
        prefix_bits = len(hashes).bit_length() + 4
        self.hashes = hashes
        self.shift = np.uint64(64 - prefix_bits)
        self.prefixes = np.zeros(1 << prefix_bits, bool)
        self.prefixes[hashes >> self.shift] = True

    def lookup(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into ``wanted`` and ``self.hashes`` of every matching pair."""
        candidates = np.flatnonzero(self.prefixes[wanted >> self.shift])
        candidate_idx, hash_idx = _find_matching_indices(
            self.hashes, wanted[candidates]
        )
        return candidates[candidate_idx], hash_idx


class EditIndex:
    """Finds all approximate matches of items within a maximum word-level edit distance.

    An item that allows k edits is split into k + 1 segments, so every match contains at least one
    of them unchanged (Wu and Manber, 1992). The words around each segment hit are then verified by
    computing the exact edit distance.
    """

    def __init__(self, items: Shingles, similarity: float):
        self.items = items
        self.lengths = np.diff(items.word_offsets)
        min_unchanged = np.ceil(np.round(self.lengths * similarity, 9)).astype(np.int64)
        self.allowed = self.lengths - np.maximum(min_unchanged, 1)
        segment_counts = np.where(self.lengths < SHINGLE_WORDS, 0, self.allowed + 1)
        item_idx = np.repeat(np.arange(len(segment_counts)), segment_counts)
        widths = np.minimum(
            self.lengths[item_idx] // segment_counts[item_idx], SHINGLE_WORDS
        )
        offsets = concat_ranges(np.zeros_like(segment_counts), segment_counts) * widths
        starts = items.word_offsets[item_idx] + offsets
        self.pieces = {}
        for width in np.unique(widths).tolist():
            hashes = window_hashes(items.words, width)
            segment_idx = np.flatnonzero(widths == width)
            segment_idx = segment_idx[np.argsort(hashes[starts[segment_idx]])]
            self.pieces[width] = (
                SortedHashes(hashes[starts[segment_idx]]),
                item_idx[segment_idx],
                offsets[segment_idx],
            )

    def search(self, texts: Shingles) -> Iterator[tuple]:
        """Yield the best match for each matching text and item.

        Each result is (text index, item index, similarity, first word, word count).
        """
        candidates, best = self._places(texts), {}
        items, group_starts = np.unique(candidates[0], return_index=True)
        for item_idx, group in zip(
            items.tolist(), np.split(candidates[1:], group_starts[1:], axis=1)
        ):
            batch_size = math.ceil(_WORDS_ALIGNED_AT_ONCE / self.lengths[item_idx])
            for start in range(0, group.shape[1], batch_size):
                for text_idx, *match in self._align(
                    texts, item_idx, *group[:, start : start + batch_size]
                ):
                    best[text_idx, item_idx] = min(
                        match, best.get((text_idx, item_idx), match)
                    )
        for (text_idx, item_idx), (edits, first_word, n_words) in best.items():
            yield text_idx, item_idx, (self.lengths[item_idx] - edits) / self.lengths[
                item_idx
            ], first_word, n_words

    def _places(self, texts: Shingles) -> np.ndarray:
        """Find candidate match positions from segment hits, sorted by item.

        The result has three rows: item index, text index and the item's implied start word.
        """
        candidates = [np.zeros((3, 0), np.int64)]
        for width, (segment_hashes, item_idx, offsets) in self.pieces.items():
            positions, segment_idx = segment_hashes.lookup(
                window_hashes(texts.words, width)
            )
            text_idx = np.searchsorted(texts.word_offsets, positions, side="right") - 1
            candidates.append(
                np.array(
                    [item_idx[segment_idx], text_idx, positions - offsets[segment_idx]]
                )
            )
        return np.unique(np.hstack(candidates), axis=1)

    def _align(
        self, texts: Shingles, item_idx: int, text: np.ndarray, starts: np.ndarray
    ) -> list:
        """Return the best alignment near each start, omitting those over the edit limit.

        Each result is [text index, edit distance, first word, word count].
        """
        item_words = self.items.words[
            slice(*self.items.word_offsets[item_idx : item_idx + 2])
        ]
        max_edits = self.allowed[item_idx]
        text_starts = texts.word_offsets[text]
        text_ends = texts.word_offsets[text + 1]
        positions = np.maximum(starts - max_edits, text_starts)[:, None] + np.arange(
            len(item_words) + 2 * max_edits
        )
        words = texts.words.take(positions, mode="clip")
        in_bounds = positions < text_ends[:, None]
        feasible = (np.isin(words, item_words) & in_bounds).sum(axis=1) >= len(
            item_words
        ) - max_edits
        if not feasible.any():
            return []
        words = words[feasible]
        in_bounds = in_bounds[feasible]
        offsets = (positions[:, 0] - text_starts)[feasible]

        # Costs are encoded as edits * edit_cost + first_word, so ties go to the earliest match.
        edit_cost = words.shape[1] + 1
        insertion_costs = np.arange(edit_cost) * edit_cost
        costs = np.tile(np.arange(edit_cost), (len(words), 1))
        for word in item_words:
            substitution_costs = costs[:, :-1] + edit_cost * (words != word)
            costs += edit_cost
            costs[:, 1:] = np.minimum(costs[:, 1:], substitution_costs)
            costs = (
                np.minimum.accumulate(costs - insertion_costs, axis=1) + insertion_costs
            )
        costs = np.where(in_bounds, costs[:, 1:], np.iinfo(np.int64).max)
        edits, first_word = np.divmod(costs.min(axis=1), edit_cost)
        matches = np.array(
            [
                text[feasible],
                edits,
                offsets + first_word,
                costs.argmin(axis=1) + 1 - first_word,
            ]
        )
        return matches.T[edits <= max_edits].tolist()


class ItemIndex:
    """An index for finding a set of benchmark items in texts."""

    def __init__(self, items: pa.Table, similarity: float, radius: int):
        self.item_ids = items["item_id"].to_pylist()
        self.similarity = similarity
        self.items = Shingles.of(items["text"])
        self.edited = EditIndex(self.items, similarity)
        hashes = self.items.hashes
        offsets = self.items.offsets
        sizes = np.diff(offsets)
        passage_size = PASSAGE_WORDS - SHINGLE_WORDS + 1
        passage_counts = np.where(sizes > passage_size, sizes - passage_size + 1, 0)
        # Index entries are ordered with all whole items first, followed by their passages.
        item_idx = np.arange(len(sizes))
        self.owners = np.append(item_idx, np.repeat(item_idx, passage_counts))
        self.starts = np.append(
            offsets[:-1], concat_ranges(offsets[:-1], passage_counts)
        )
        self.ends = np.append(offsets[1:], self.starts[len(item_idx) :] + passage_size)
        fingerprints = self.items.simhashes(self.starts, self.ends)
        self.hamming = HammingIndex(fingerprints, self.ends - self.starts, radius)

        item_sizes = np.repeat(sizes, sizes)
        entry_sizes = np.append(item_sizes, np.minimum(item_sizes, passage_size))
        pairs = pa.table({"shingle": np.tile(hashes, 2), "size": entry_sizes})
        pairs = pairs.group_by(["shingle", "size"]).aggregate([]).sort_by("shingle")
        self.known = SortedHashes(pairs["shingle"].to_numpy())
        self.known_sizes = pairs["size"].to_numpy()

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaks found in each text."""
        shingles = Shingles.of(texts)
        text_indices, starts, ends, sizes = self._possible_windows(shingles)
        leaks: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        ranks: dict[tuple, tuple] = {}
        for i, entry_idx in self.hamming.within_radius(
            shingles.simhashes(starts, ends), sizes
        ):
            item_idx = self.owners[entry_idx]
            is_whole_item = entry_idx < len(self.item_ids)
            best_rank = ranks.get((text_indices[i], item_idx), ())
            if best_rank >= (is_whole_item, 1):
                continue
            entry_span = slice(self.starts[entry_idx], self.ends[entry_idx])
            similarity = shingles.similarity(
                slice(starts[i], ends[i]), self.items, entry_span
            )
            if (
                similarity >= self.similarity
                and (is_whole_item, similarity) > best_rank
            ):
                ranks[text_indices[i], item_idx] = is_whole_item, similarity
                first_word = starts[i] - shingles.offsets[text_indices[i]]
                n_words = ends[i] - starts[i] + SHINGLE_WORDS - 1
                leaks[text_indices[i]][item_idx] = (
                    self.item_ids[item_idx],
                    similarity,
                    first_word,
                    n_words,
                )
        for i, item_idx, *match in self.edited.search(shingles):
            is_whole_item, _ = ranks.get((i, item_idx), (False, 0))
            if not is_whole_item:
                leaks[i][item_idx] = (self.item_ids[item_idx], *match)
        return pa.array([list(text_leaks.values()) for text_leaks in leaks], _LEAKS)

    def _possible_windows(self, shingles: Shingles) -> np.ndarray:
        """Find candidate windows whose weighted fraction of indexed shingles meets the threshold.

        The result has four rows: text index, start, end and entry size.
        """
        positions, hash_idx = self.known.lookup(shingles.hashes)
        sizes = self.known_sizes[hash_idx]
        cum_weights = lengths_to_offsets(shingles.weights)

        windows = [np.zeros((4, 0), np.int64)]
        for size in np.unique(sizes).tolist():
            hits = positions[sizes == size]
            # Generate each window only for the first hit it contains, to avoid duplicates.
            window_counts = np.minimum(np.diff(hits, prepend=-1), size)
            starts = concat_ranges(hits - window_counts + 1, window_counts)
            text_idx = np.searchsorted(shingles.offsets, starts, side="right") - 1
            ends = np.minimum(starts + size, shingles.offsets[text_idx + 1])
            cum_hit_weights = lengths_to_offsets(shingles.weights[hits])
            overlap = (
                cum_hit_weights[np.searchsorted(hits, ends)]
                - cum_hit_weights[np.searchsorted(hits, starts)]
            )
            is_complete = (ends - starts == size) | (
                starts == shingles.offsets[text_idx]
            )
            is_candidate = is_complete & (
                overlap / (cum_weights[ends] - cum_weights[starts]) >= self.similarity
            )
            windows.append(
                np.array([text_idx, starts, ends, np.full(len(text_idx), size)])[
                    :, is_candidate
                ]
            )
        return np.hstack(windows)


def _find_matching_indices(
    sorted_keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``wanted`` and ``sorted_keys`` of every matching pair."""
    starts = np.searchsorted(sorted_keys, wanted)
    matched_idx = np.flatnonzero(starts < len(sorted_keys))
    matched_idx = matched_idx[sorted_keys[starts[matched_idx]] == wanted[matched_idx]]
    counts = (
        np.searchsorted(sorted_keys, wanted[matched_idx], side="right")
        - starts[matched_idx]
    )
    return np.repeat(matched_idx, counts), concat_ranges(starts[matched_idx], counts)
