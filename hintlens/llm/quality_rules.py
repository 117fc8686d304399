"""Quality rules whose thresholds adapt to each language and source. SQL only.

Typical values vary: German words are long, and a code forum is full of symbols. A document
therefore fails a rule if it lies far outside the quartiles of its peer group. Unlike a percentile
cutoff, this drops nothing from a clean source. Each rule has a minimum margin: when a group's
interquartile range (IQR) is below ``least_spread``, the threshold still follows the quartiles but
the margin is constant.

The quartiles come from sketches that count values in logarithmic bins (Masson, Rim and Lee, 2019,
"DDSketch"). Sketches merge by addition, so no single task collects them from all partitions, and
the result does not depend on partitioning or task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from hintlens.functions.columns import let, alias_expressions
from hintlens.llm.corpus import WHITESPACE_CHARS, unique_column_name, with_struct_fields
from hintlens.operators.skew import lookup_join
from hintlens.session import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Bin width on a log scale, which limits the relative error of a quantile to half a percent.
BIN_WIDTH = 0.01

_PEER_GROUP_KEYS = ["lang", "source"]


@dataclass(frozen=True)
class Rule:
    """An outlier check on ``signal``, a SQL expression over the columns of :func:`measure_texts`.

    ``least_spread`` is a floor on the IQR, for cases such as a group where most documents have no
    symbols. Only a ``two_sided`` rule also has a lower threshold.
    """

    name: str
    signal: str
    least_spread: float
    two_sided: bool = False


RULES = (
    Rule("word_length", "word_chars / greatest(n_words, 1)", 0.5, two_sided=True),
    Rule("symbols", "n_symbols / greatest(n_words, 1)", 0.03),
    Rule("capitals", "n_capitals / greatest(word_chars, 1)", 0.05),
    Rule("duplicate_lines", "n_dup_lines / greatest(n_lines, 1)", 0.12),
    Rule("repeated_words", "n_repeat_words / greatest(n_words, 1)", 0.12),
)


def _repeated_word_count_sql() -> str:
    """Return SQL that counts the ``words`` covered by a trigram occurring more than once.

    Each trigram is packed into one integer, with its hash in the high bits and its position in the
    low bits, so a plain sort makes equal trigrams adjacent. Neighbours with equal hashes are then
    compared word by word.
    """
    trigram_sql = "xxhash64(words[i], words[i + 1], words[i + 2]) & ~low | i"

    def equals_sql(other: str) -> str:
        return f"""(w ^ {other}) & ~low = 0
            AND slice(words, int(w & low) + 1, 3) = slice(words, int({other} & low) + 1, 3)"""

    repeated_sql = f"""filter(windows, (w, k) -> k > 0 AND {equals_sql("windows[k - 1]")}
        OR k + 1 < size(windows) AND {equals_sql("windows[k + 1]")})"""
    count_sql = let(
        "size(array_distinct(flatten(spans)))",
        low="shiftleft(1L, length(bin(size(words)))) - 1",
        windows=f"sort_array(transform(sequence(0, size(words) - 3), i -> coalesce({trigram_sql}, 0L)))",
        spans=f"transform({repeated_sql}, w -> sequence(w & low, (w & low) + 2))",
    )
    return f"IF(size(words) < 4, 0, {count_sql})"


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add counts over the full ``text`` and a ``base_failed`` flag to every row. Does not shuffle.

    Words are split on ASCII whitespace, and a null text is treated as empty. The counts are
    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_capitals``, ``n_lines``
    (non-blank lines), ``n_dup_lines`` (those that duplicate an earlier one) and ``n_repeat_words``.
    A text fails the base rules if it has under 50 words or over half are in repeated trigrams.
    """

    def char_count_sql(pattern: str) -> str:
        return f"length(letters) - length(regexp_replace(letters, '{pattern}+', ''))"

    counts = {
        "n_words": "size(words)",
        "word_chars": "length(letters)",
        "n_symbols": char_count_sql("[#*$%&|<>]"),
        "n_capitals": char_count_sql(r"\\p{Lu}"),
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_word_count_sql(),
    }
    stats_sql = let(
        f"named_struct({', '.join(f'{name!r}, bigint({sql})' for name, sql in counts.items())})",
        whole="coalesce(text, '')",
        words=f"array_remove(split(whole, '[{WHITESPACE_CHARS}]'), '')",
        letters="concat_ws('', words)",
        lines=f"filter(split(whole, '\\n'), line -> line RLIKE '[^{WHITESPACE_CHARS}]')",
    )
    failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return with_struct_fields(docs, expr(stats_sql)).withColumn(
        "base_failed", expr(failed_sql)
    )


def sketch_signals(doc_stats: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Count the rows that pass the base rules, by ``lang``, ``source``, ``rule`` and ``bin``.

    The union of the sketches of two corpora is a sketch of both. A null language or source forms
    its own group, and rows are not deduplicated.
    """
    signals = ", ".join(f"{rule.name!r}, double({rule.signal})" for rule in rules)
    values = doc_stats.filter("NOT base_failed").selectExpr(
        *_PEER_GROUP_KEYS, f"stack({len(rules)}, {signals}) AS (rule, value)"
    )
    midpoint_sql = f"exp(rint(ln(abs(value)) / {BIN_WIDTH}D) * {BIN_WIDTH}D)"
    binned = alias_expressions(bin=f"IF(value = 0, 0D, signum(value) * {midpoint_sql})")
    return (
        values.groupBy(*_PEER_GROUP_KEYS, "rule", *binned)
        .count()
        .filter("bin IS NOT NULL")
    )


def fit_thresholds(
    sketches: DataFrame,
    rules: Sequence[Rule] = RULES,
    reach: float = 3.0,
    min_group_size: int = 50,
) -> DataFrame:
    """Compute a struct of ``low`` and ``high`` for each rule, per ``lang`` and ``source``.

    Thresholds lie ``reach`` interquartile ranges beyond the quartiles. A group with fewer than
    ``min_group_size`` rows falls back to the quartiles of its language, then of the whole corpus.
    """
    sketches = materialize(sketches)
    language_key = struct("lang").alias("language")
    valid_quartiles = when(col("peers") >= min_group_size, col("quartiles"))
    group_quartiles = _compute_quartiles(sketches, _PEER_GROUP_KEYS).select(
        *_PEER_GROUP_KEYS, language_key, valid_quartiles.alias("of_pair")
    )
    language_quartiles = _compute_quartiles(sketches, ["lang"]).select(
        language_key, valid_quartiles.alias("of_language")
    )
    corpus_quartiles = _compute_quartiles(sketches, []).select("quartiles").scalar()
    resolved = group_quartiles.join(language_quartiles, "language", "left").withColumn(
        "quartiles", coalesce("of_pair", "of_language", corpus_quartiles)
    )

    thresholds = []
    for rule in rules:
        q1, q3 = (col("quartiles")[rule.name][i] for i in (0, 1))
        margin = reach * greatest(q3 - q1, lit(rule.least_spread))
        low = q1 - margin if rule.two_sided else lit(float("-inf"))
        bounds = struct(low.alias("low"), (q3 + margin).alias("high"))
        thresholds.append(bounds.alias(rule.name))
    return resolved.select(*_PEER_GROUP_KEYS, *thresholds)


def _compute_quartiles(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's sketches into a row count (``peers``) and a map from rule to [Q1, Q3]."""
    merged = sketches.groupBy(*keys, "rule", "bin").agg(F.sum("count").alias("count"))
    window = Window.partitionBy(*keys, "rule")
    ranked = merged.withColumns(
        {
            "rank": F.sum("count").over(window.orderBy("bin")),
            "peers": F.sum("count").over(window),
        }
    )
    quartiles_sql = ", ".join(
        f"min(IF(4 * rank >= {quartile} * peers, bin, NULL))" for quartile in (1, 3)
    )
    by_rule = ranked.groupBy(*keys, "rule", "peers").agg(
        *alias_expressions(quartiles=f"array({quartiles_sql})")
    )
    map_sql = "map_from_entries(collect_list(struct(rule, quartiles)))"
    return by_rule.groupBy(*keys).agg(
        *alias_expressions(peers="max(peers)", quartiles=map_sql)
    )


def apply_thresholds(
    doc_stats: DataFrame, thresholds: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``failed_rules`` (comma-separated rule names) and ``kept`` to every row.

    A row is kept if it passes the base rules and all others. A value on a threshold passes, as does
    a row whose language and source have no thresholds. Empty input returns no rows.
    """
    bounds_col = unique_column_name(doc_stats)
    join_key = f"{bounds_col}_"
    key_expr = struct(*_PEER_GROUP_KEYS)
    lookup = thresholds.select(
        key_expr.alias(join_key), struct(*(r.name for r in rules)).alias(bounds_col)
    )
    failures = []
    for rule in rules:
        bounds = col(bounds_col)[rule.name]
        failures.append(
            when(~expr(rule.signal).between(bounds["low"], bounds["high"]), rule.name)
        )
    return (
        lookup_join(
            doc_stats.withColumn(join_key, key_expr), lookup, [join_key], "left"
        )
        .withColumn("failed_rules", concat_ws(",", *failures))
        .withColumn("kept", expr("NOT base_failed AND failed_rules = ''"))
        .drop(join_key, bounds_col)
    )
