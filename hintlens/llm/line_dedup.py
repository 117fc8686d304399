"""Deletes runs of lines that occurred earlier in the corpus, found by winnowing. SQL only.

A run is *substantial* if it has ``min_lines`` lines or ``min_chars`` characters.

1. The window at a line is the shortest substantial run that starts there, and its least line hash
   is its fingerprint. Every substantial run holds a whole window, so all its occurrences are sure
   to select the same fingerprint (Schleimer, Wilkerson and Aiken, 2003).
2. Positions are joined on their fingerprint, and those that stand alone are done with.
3. Each remaining position is extended backwards and forwards, line by line. An extension matches if
   it also starts at an earlier place. Comparing it with the earliest place alone decides that, so a
   line that a million documents share makes a million rows and no pairs.
4. Extensions stop at ``min_lines`` lines, where those of the next fingerprint take over. Together
   they cover a repeated run of any length, and all lines that they cover are deleted.

A line that ``min_documents`` documents share is boilerplate, and a substantial run however short it
is. Winnowing need not select it, so such lines are counted on their own.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    struct,
)

from hintlens.functions.columns import let, alias_expressions
from hintlens.llm.corpus import WHITESPACE_CHARS, document_key, unique_column_name
from hintlens.session import materialize

# Blank lines belong to the line before them.
_LINES = rf"split(text, '\\n(?=[{WHITESPACE_CHARS}&&[^\\n]]*+[^{WHITESPACE_CHARS}])')"
_TRIMMED = r"btrim(line, ' \t\n\u000B\u000C\r')"


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 100, min_documents: int = 10
) -> DataFrame:
    """Every row of ``docs``, with repeated runs cut from ``text`` and counted in ``removed_lines``.

    A line goes if it lies in a substantial run that also starts earlier, in the order of ``doc_id``
    (null first, ties by a hash of the text) and then of lines. By default, any repeat of whole
    lines with over 50 words is substantial. Lines are compared by 64-bit hashes, without the blanks
    at their ends; blank lines don't count, and stay or go with the line before them.

    Null and empty texts stay as they are, and a text that loses all lines becomes empty. Rows with
    the same id and text are one document, and each gets that document's result.
    """
    if min(min_lines, min_chars, min_documents) < 1:
        raise ValueError("min_lines, min_chars and min_documents must be positive")
    boilerplate = _find_boilerplate_lines(docs, min_chars, min_documents)
    positions = materialize(_fingerprint_lines(docs, min_lines, min_chars))
    shared = (
        positions.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    matched = positions.join(materialize(shared), "fingerprint", "left_semi")
    runs = _expand_candidate_runs(matched, min_lines, min_chars).unionByName(
        boilerplate
    )
    removed = _find_duplicate_lines(materialize(runs))

    found = unique_column_name(docs)
    removed = materialize(removed.select(struct("document", "lines").alias(found)))
    kept = f"array_except(sequence(0, size(_lines) - 1), {found}.lines)"
    rest = let(f"array_join(transform({kept}, i -> _lines[i]), '\\n')", _lines=_LINES)
    outcome = {
        "text": expr(f"IF({found} IS NULL, text, {rest})"),
        "removed_lines": expr(f"bigint(coalesce(array_size({found}.lines), 0))"),
    }
    joined = docs.join(removed, document_key() == col(found)["document"], "left")
    return joined.withColumns(outcome).drop(found)


def _meets_min_length(first: str, lines: str, min_lines: int, min_chars: int) -> str:
    """SQL for whether ``lines`` lines from index ``first`` of ``chars`` exist and are enough."""
    total = (
        f"aggregate(slice(chars, {first} + 1, {lines}), 0L, (total, n) -> total + n)"
    )
    inside = f"{first} >= 0 AND {first} + {lines} <= size(chars)"
    return f"IF({inside}, {lines} = {min_lines} OR {total} >= {min_chars}, false)"


def _fingerprint_lines(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """A row per selected line, with the hashes and lengths of nearby lines from ``origin`` on."""
    reach = min_lines - 1
    enough = _meets_min_length("i", "width", min_lines, min_chars)
    least = let(
        "i + int(array_position(members, array_min(members))) - 1",
        shortest=f"array_min(filter(sequence(1, {min_lines}), width -> {enough}))",
        members="slice(hashes, i + 1, shortest)",
    )
    origin = f"greatest(i - {reach}, 0)"
    position = f"""named_struct(
        'fingerprint', hashes[i], 'line', i, 'origin', {origin},
        'hashes', slice(hashes, {origin} + 1, {2 * reach + 1}),
        'chars', slice(chars, {origin} + 1, {2 * reach + 1}))"""
    positions = let(
        f"transform(selected, i -> {position})",
        trimmed=f"transform({_LINES}, line -> {_TRIMMED})",
        hashes="transform(trimmed, line -> xxhash64(line))",
        chars="transform(trimmed, line -> length(line))",
        # Only blank lines at the very top have no characters, and no run starts with them.
        minima=f"transform(chars, (c, i) -> IF(c > 0, {least}, NULL))",
        selected="array_distinct(array_compact(minima))",
    )
    texts = docs.select("doc_id", "text")
    keyed = texts.select(document_key().alias("document"), "text")
    return keyed.select("document", inline(expr(positions)))


def _expand_candidate_runs(
    positions: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """The substantial runs of up to ``min_lines`` lines around each position."""
    shapes = [
        struct(lit(back).alias("back"), lit(width).alias("width"))
        for width in range(1, min_lines + 1)
        for back in range(width)
    ]
    first = "(line - back - origin)"
    return (
        positions.select("*", inline(array(*shapes)))
        .filter(
            f"get(chars, {first}) > 0 AND {_meets_min_length(first, 'width', min_lines, min_chars)}"
        )
        .select(
            "width",
            *alias_expressions(
                run=f"xxhash64(slice(hashes, {first} + 1, width))",
                place="named_struct('document', document, 'line', line - back)",
            ),
        )
    )


def _find_boilerplate_lines(
    docs: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    """A run of one line at each place of a short line that ``min_documents`` documents have."""
    trimmed = expr(f"transform({_LINES}, line -> {_TRIMMED})")
    keyed = docs.select("doc_id", "text").select(
        document_key().alias("document"), "text"
    )
    short = materialize(
        keyed.select("document", posexplode(trimmed).alias("line", "trimmed"))
        .filter(f"trimmed != '' AND length(trimmed) < {min_chars}")
        .select(
            *alias_expressions(
                run="xxhash64(array(xxhash64(trimmed)))", place="struct(document, line)"
            )
        )
    )
    spread = short.groupBy("run").agg(
        *alias_expressions(documents="count(DISTINCT place.document)")
    )
    common = materialize(spread.filter(f"documents >= {min_documents}").select("run"))
    return short.join(common, "run", "left_semi").withColumn("width", lit(1))


def _find_duplicate_lines(runs: DataFrame) -> DataFrame:
    """For each document that has any, the lines of runs that also start at an earlier place."""
    ends = runs.groupBy("run").agg(
        *alias_expressions(earliest="min(place)", latest="max(place)")
    )
    repeated = materialize(ends.filter("earliest < latest").drop("latest"))
    lines = explode(expr("sequence(place.line, place.line + width - 1)"))
    return (
        runs.join(repeated, "run")
        .filter("place > earliest")
        .select("place.document", lines.alias("line"))
        .groupBy("document")
        .agg(collect_set("line").alias("lines"))
    )
