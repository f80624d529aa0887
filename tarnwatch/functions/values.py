"""Generic SQL expression helpers: literals, conditionals, strict number parsing, seeded hashing."""

import math
from collections.abc import Iterable, Mapping
from datetime import date

# Absolute tolerance for floating-point error when comparing a computed value with a threshold.
TOLERANCE = 1e-9

_ASCII_WHITESPACE = r"' \t\n\u000B\u000C\r'"
_DECIMAL_PATTERN = r"r'\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z'"
_MICROS_PER_DAY = 86_400_000_000


def literal(value: str | float | bool | None) -> str:
    """Render a library constant as a SQL literal. Floats become doubles, never decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{value}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a ``CASE WHEN`` expression from (condition, result) pairs."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END"


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Return the first label whose condition is true."""
    branches = ((condition, literal(label)) for label, condition in conditions.items())
    return case_when(branches, literal(otherwise))


def all_matching_labels(conditions: Mapping[str, str]) -> str:
    """Return an array of all labels whose condition is true, in the given order."""
    elements = (
        f"IF({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return f"array_compact(array({', '.join(elements)}))"


def recode(value: str, mapping: Mapping, otherwise: str | None = None) -> str:
    """Look up ``value`` in a small constant mapping using a ``CASE`` expression."""
    when_clauses = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {value} {when_clauses} ELSE {literal(otherwise)} END"


def is_in(value: str, options: Iterable[str | int]) -> str:
    """Check whether ``value`` is one of the given constants."""
    return f"{value} IN ({', '.join(map(literal, options))})"


def count_non_null(values: Iterable[str]) -> str:
    """Count the non-null ``values`` within a row."""
    return "(" + " + ".join(f"int({value} IS NOT NULL)" for value in values) + ")"


def is_finite(value: str) -> str:
    """Check whether ``value`` is finite. Spark orders NaN above infinity, so NaN is rejected too."""
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def finite_or_default(value: str, otherwise: str = "NULL") -> str:
    """Return ``value`` if it is finite, else ``otherwise``."""
    return f"IF(abs({value}) < double('inf'), {value}, {otherwise})"


def parse_decimal(text: str) -> str:
    """Parse ``text`` as an ASCII decimal number, returning null if it is malformed.

    A plain cast would also accept ``NaN``, ``68F`` and hexadecimals. Exponent overflow yields
    infinity, which :func:`finite_or_default` or a range check removes.
    """
    return f"try_cast(IF({text} RLIKE {_DECIMAL_PATTERN}, {text}, NULL) AS double)"


def ascii_trim(text: str) -> str:
    """Trim leading and trailing ASCII whitespace from ``text``."""
    return f"btrim({text}, {_ASCII_WHITESPACE})"


def ascii_lower(text: str) -> str:
    """Lowercase the ASCII letters in ``text``, leaving other characters unchanged."""
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def to_utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    midnight_micros = f"({micros} - pmod({micros}, {_MICROS_PER_DAY}))"
    return f"date_from_unix_date(int({midnight_micros} DIV {_MICROS_PER_DAY}))"


def day_number(day: date) -> int:
    """Return the number of days since the Unix epoch, matching ``unix_date``."""
    return (day - date(1970, 1, 1)).days


def clip(value: str, low: float, high: float) -> str:
    """Clamp a non-null ``value`` to the closed interval [``low``, ``high``]."""
    return f"least(greatest({value}, {literal(float(low))}), {literal(float(high))})"


def sorted_array_median(sorted_array: str) -> str:
    """Return the median of a sorted array, or null if empty. Even sizes average the middle two."""
    low, high = (
        f"get({sorted_array}, shiftright(size({sorted_array}) - {offset}, 1))"
        for offset in (1, 0)
    )
    return f"{low} / 2 + {high} / 2"


def round_half_up(value: str, digits: int) -> str:
    """Round ``value`` half up, allowing for floating-point error just below the midpoint."""
    scale = literal(10.0**digits)
    return f"(floor(({value} + {TOLERANCE}) * {scale} + 0.5D) / {scale})"


def seeded_hash(keys: Iterable[str], seed: int, salt: str) -> str:
    """Return a pseudorandom 64-bit hash that depends only on the keys, seed and salt.

    Unlike ``rand``, it is deterministic across task retries and independent of partitioning.
    """
    return f"xxhash64({literal(salt)}, {seed}L, {', '.join(keys)})"
