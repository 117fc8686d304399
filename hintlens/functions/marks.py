"""SQL expressions that classify log rows by ``score`` and ``answer``.

``score`` holds a grade for an attempt but the hint text for a hint, so it can't simply be cast. The
two columns are evaluated independently: a hint whose text is ``0.5`` is also a correct event.
"""

# The value of `answer` that marks a row as a hint.
HINT_ANSWER = "Hint"

_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# The numeric score, or null if it isn't a decimal number. Most scores are 0 or 1 and skip the regex.
GRADE = f"""
    CASE WHEN score = '0' THEN 0D
         WHEN score = '1' THEN 1D
         WHEN score RLIKE r'{_DECIMAL_PATTERN}' THEN try_cast(score AS double)
    END"""

# Non-null flags derived from `answer` and `grade`. Partial credit counts as correct.
FLAGS = {
    "is_hint": f"answer <=> '{HINT_ANSWER}'",
    "is_try": f"answer IS NOT NULL AND answer != '{HINT_ANSWER}'",
    "is_correct": "coalesce(grade != 0, false)",
    "is_wrong": "grade <=> 0D",
}

GRADED_TRY = "(is_try AND (is_correct OR is_wrong))"
CORRECT_TRY = "(is_try AND is_correct)"
WRONG_TRY = "(is_try AND is_wrong)"
