"""Find each wrong answer's approximate nearest neighbour, so hints can be reused between them.

Similarity is the Jaccard index of two texts' character trigrams. Comparing all pairs within a
question would be quadratic. Instead, texts are sorted repeatedly, each time by a different MinHash
signature, so texts that share many trigrams tend to be adjacent (based on LSH Forest: Bawa, Condie
and Ganesan, 2005). Exact similarity is computed for pairs that are adjacent in any ordering. Each
ordering costs one sort, regardless of how many texts are similar. Questions with many texts need
more orderings, so the count is doubled until the second half barely improves on the first.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit

from hintlens.functions.columns import let, alias_expressions
from hintlens.operators.answers import incorrect_answers
from hintlens.operators.mistakes import ATTEMPT_WITHOUT_SPACES
from hintlens.operators.skew import SkewSafeWindow, last_before
from hintlens.schema import QUESTION_KEY
from hintlens.session import materialize

FIRST_ORDERINGS = 12
MAX_DOUBLINGS = 12

# The search has converged when, among texts with a close neighbour, only a small fraction improved
# substantially in the last doubling.
CLOSE_SIMILARITY = 0.6
NOTABLE_GAIN = 0.1
SETTLED_SHARE = 0.04

# Each sort key packs eight one-byte MinHash values.
_DIGITS = 8
_SORTED = SkewSafeWindow(
    keys=[*QUESTION_KEY, "ordering"], order=["sort_key", "attempt_text"]
)
_TEXT = [*QUESTION_KEY, "attempt_text"]


def _pieces(text: str) -> str:
    """Build SQL for a text's distinct trigrams, or the text itself if under three characters."""
    start_positions = f"sequence(1, greatest(length({text}) - 2, 1))"
    return f"array_distinct(transform({start_positions}, start -> substr({text}, start, 3)))"


def _sort_keys(trigram_hashes: Column, orderings: range) -> Column:
    """Compute one 64-bit MinHash sort key per ordering from a text's trigram hashes."""

    def compute_minhash_keys(hashes: pa.Array) -> pa.Array:
        values = hashes.flatten().to_numpy().view(np.uint64)
        lengths = hashes.value_lengths().to_numpy()
        starts = np.cumsum(lengths) - lengths
        keys = np.zeros((len(hashes), len(orderings), _DIGITS), np.uint8)
        for index, ordering in enumerate(orderings):
            multipliers = np.random.default_rng(ordering).integers(
                2**64, size=_DIGITS, dtype=np.uint64
            )
            for byte_index, multiplier in enumerate(multipliers | 1):
                keys[:, index, byte_index] = (
                    np.minimum.reduceat(values * multiplier, starts) >> 24
                )
        offsets = np.arange(len(hashes) + 1, dtype=np.int32) * len(orderings)
        return pa.ListArray.from_arrays(offsets, keys.view(np.int64).ravel())

    return arrow_udf(compute_minhash_keys, "array<bigint>")(trigram_hashes)


def _compare_adjacent(texts: DataFrame, orderings: range) -> DataFrame:
    """Score each text against every adjacent ``candidate``, recording the pair's first ``ordering``."""
    trigram_hashes = expr(
        f"transform({_pieces('attempt_text')}, piece -> xxhash64(piece))"
    )
    with_sort_keys = texts.select(
        *_TEXT, _sort_keys(trigram_hashes, orderings).alias("sort_keys")
    )
    exploded = with_sort_keys.selectExpr(
        *_TEXT, "posexplode_outer(sort_keys) AS (ordering, sort_key)"
    )
    pair_key = alias_expressions(
        one="least(attempt_text, previous)", other="greatest(attempt_text, previous)"
    )
    pairs = (
        _SORTED.scan(exploded, previous=last_before("attempt_text"))
        .groupBy(*QUESTION_KEY, *pair_key)
        .agg(*alias_expressions(ordering=f"min(ordering) + {orderings.start}"))
    )
    jaccard_similarity = let(
        "shared / (size(these) + size(those) - shared)",
        these=_pieces("one"),
        those=_pieces("other"),
        shared="size(array_intersect(these, those))",
    )
    # The first text in an ordering is paired with itself, so a text with no neighbours keeps a row.
    candidate_sql = (
        "IF(similarity > 0 AND one != other, struct(similarity, neighbour), NULL)"
    )
    return (
        pairs.select("*", *alias_expressions(similarity=jaccard_similarity))
        .selectExpr(
            "*", "stack(2, one, other, other, one) AS (attempt_text, neighbour)"
        )
        .select(*_TEXT, "ordering", *alias_expressions(candidate=candidate_sql))
    )


def nearest_texts(texts: DataFrame) -> DataFrame:
    """Find the approximate nearest ``neighbour``, if any, of each ``attempt_text`` within its question.

    Input texts must be distinct per question. ``similarity`` is exact for the returned pair.
    """
    num_orderings = FIRST_ORDERINGS
    candidates = _compare_adjacent(texts, range(num_orderings))
    for _ in range(MAX_DOUBLINGS):
        baseline_sql = f"coalesce(max(candidate.similarity) FILTER (WHERE ordering < {num_orderings // 2}), 0)"
        best_matches = materialize(
            candidates.groupBy(*_TEXT).agg(
                *alias_expressions(candidate="max(candidate)", halfway=baseline_sql)
            )
        )
        close_matches = best_matches.filter(
            f"candidate.similarity >= {CLOSE_SIMILARITY}D"
        )
        improved_share = close_matches.selectExpr(
            f"avg(int(candidate.similarity - halfway > {NOTABLE_GAIN}D))"
        )
        if (improved_share.first()[0] or 0) <= SETTLED_SHARE:
            return best_matches.select(
                *_TEXT, "candidate.neighbour", "candidate.similarity"
            )
        previous_best = best_matches.select(
            *_TEXT, lit(0).alias("ordering"), "candidate"
        )
        candidates = previous_best.unionByName(
            _compare_adjacent(best_matches, range(num_orderings, 2 * num_orderings))
        )
        num_orderings *= 2
    raise RuntimeError(f"the search did not settle in {MAX_DOUBLINGS} doublings")


def nearest_wrong_answer(submissions: DataFrame) -> DataFrame:
    """Find the approximate nearest neighbour of each distinct incorrect answer within its question."""
    wrong_answers = incorrect_answers(
        submissions.select(*QUESTION_KEY, "expected", "attempt").distinct()
    )
    return nearest_texts(
        wrong_answers.select(
            *QUESTION_KEY, *alias_expressions(attempt_text=ATTEMPT_WITHOUT_SPACES)
        ).distinct()
    )
