"""SQL text (DuckDB dialect) for the parsing and casting rules.

The jobs' reference SQL is assembled from these fragments; it states what
each job returns over the stored tables registered as views by name.
"""

from __future__ import annotations

from quotewise.functions.casts import (
    DECIMAL_PATTERN,
    FALSE_WORDS,
    INT_PATTERN,
    MAX_EPOCH_SECOND,
    MIN_EPOCH_SECOND,
    NON_FINITE_PATTERN,
    TRUE_WORDS,
    WHOLE_NUMBER_PATTERN,
)


def q(words: list[str]) -> str:
    return ", ".join(f"'{w}'" for w in words)


#: Distinct messages with their payload as text (NULL when not UTF-8).
MESSAGES = """
(SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS ts,
        CASE WHEN value IS NOT NULL THEN TRY(decode(value)) END AS v
 FROM feed_messages)
"""


def field(name: str, v: str = "v") -> str:
    """A record field as text; NULL unless the payload is a JSON object."""
    return (
        f"json_extract_string(CASE WHEN json_valid({v}) AND json_type({v}) = 'OBJECT' "
        f"THEN {v} END, '$.\"{name}\"')"
    )


def to_int(t: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({t}, '{INT_PATTERN}', 1), '') AS INTEGER)"


def to_double(t: str) -> str:
    return (
        f"CASE WHEN regexp_matches({t}, '{DECIMAL_PATTERN}') OR regexp_matches({t}, '{NON_FINITE_PATTERN}') "
        f"THEN TRY_CAST(trim({t}) AS DOUBLE) END"
    )


def to_bool(t: str) -> str:
    return (
        f"CASE WHEN lower({t}) IN ({q(TRUE_WORDS)}) THEN true "
        f"WHEN lower({t}) IN ({q(FALSE_WORDS)}) THEN false END"
    )


def epoch_seconds(t: str) -> str:
    d = to_double(t)
    s = f"trunc(({d}) / 1000.0)"
    return (
        f"CASE WHEN NOT isnan({d}) AND NOT isinf({d}) AND {s} BETWEEN {MIN_EPOCH_SECOND} AND {MAX_EPOCH_SECOND} "
        f"THEN CAST({s} AS BIGINT) END"
    )


def to_ts(t: str) -> str:
    return f"make_timestamp(({epoch_seconds(t)}) * 1000000)"


def whole_number(t: str) -> str:
    return f"CASE WHEN regexp_matches({t}, '{WHOLE_NUMBER_PATTERN}') THEN TRY_CAST(trim({t}) AS BIGINT) END"


def typed(name: str, staging_type: str, v: str = "v") -> str:
    t = field(name, v)
    return {
        "string": t,
        "int": to_int(t),
        "double": to_double(t),
        "boolean": to_bool(t),
        "timestamp": to_ts(t),
    }[staging_type]


def utc(col: str) -> str:
    """A stored timestamp column as UTC wall time."""
    return f"timezone('UTC', {col})"
