"""Fallback parsing for valid JSON that exceeds the limits of Spark's parser.

Spark rejects an entire document if it contains a value nested 1,000 levels deep, a 1,000-digit
number or a very long field name, even in a field that is not selected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Shorter documents cannot exceed any parser limit.
MIN_REJECTED_LENGTH = 1000

_WHITESPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_PLAIN_VALUE = (
    rf"{_STRING}|{_NUMBER}|true|false|null|\[{_WHITESPACE}\]|\{{{_WHITESPACE}\}}"
)
# A field name forms a single token with the preceding brace or comma and the following colon.
_TOKEN = rf"[{{,]{_WHITESPACE}{_STRING}{_WHITESPACE}:|{_PLAIN_VALUE}|[^ \t\n\r]"

# Parser state: the bracket stack, innermost first (open), whether a value is expected (due), and
# the output so far (outline). An unexpected token sets the state to null permanently.
_STATE_TRANSITION_SQL = rf"""(state, token) -> CASE
    WHEN state.due AND (token = '[' OR token LIKE '{{%:') THEN struct(
        left(token, 1) || state.open AS open, true AS due, state.outline || CASE state.open
            WHEN '' THEN token WHEN '{{' THEN '[]' ELSE '' END AS outline)
    WHEN state.due AND token RLIKE r'\A(?:{_PLAIN_VALUE})\z' THEN struct(
        state.open AS open, false AS due, state.outline || CASE WHEN state.open != '{{' THEN ''
            WHEN token RLIKE r'\A[-0-9].{{99}}' THEN '0.5' ELSE token END AS outline)
    WHEN NOT state.due AND left(state.open, 1) || token RLIKE r'\A(?:\[,\z|\{{,[^,])' THEN struct(
        state.open AS open, true AS due,
        state.outline || if(state.open = '{{', token, '') AS outline)
    WHEN NOT state.due AND left(state.open, 1) || token IN ('[]', '{{}}') THEN struct(
        substring(state.open, 2) AS open, false AS due,
        state.outline || if(state.open = '{{', token, '') AS outline)
    END"""


def shallow_json(col_name: str) -> Column:
    """Return a JSON object's top-level fields, with placeholders for nested or oversized content.

    Nested values become ``[]``, numbers of 100 or more characters become ``0.5``, and field names
    of about 1,000 or more characters become empty. The whole document is validated, and invalid
    JSON returns null. Non-object input never produces an object.
    """
    shorten_sql = r"""token -> regexp_replace(token, r'(?s)\A([{,])\s*".{999,}"\s*:\z', '$1"":')"""
    return expr(f"""aggregate(
            transform(regexp_extract_all({col_name}, r'{_TOKEN}', 0), {shorten_sql}),
            struct('' AS open, true AS due, '' AS outline),
            {_STATE_TRANSITION_SQL},
            state -> if(state.open = '' AND NOT state.due, state.outline, NULL))""")
