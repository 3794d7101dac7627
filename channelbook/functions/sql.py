"""Helpers for safely embedding configuration values in Spark SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import date

Value = str | bool | int | float | date | None


def literal(value: Value) -> str:
    """Render a value as a SQL literal, escaping strings to prevent SQL injection."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{value!r}D"
    return str(value)


def array_of(values: Iterable[Value]) -> str:
    """Build an array of literals."""
    return f"array({', '.join(map(literal, values))})"


def is_in(expression: str, values: Iterable[Value]) -> str:
    """Build an exact-match IN predicate: null for null input, always false if there are no values."""
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND; true if there are none."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR; false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from ``(condition, result)`` pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def lookup(expression: str, mapping: Mapping[Value, Value]) -> str:
    """Look up a value in a small static mapping, returning null if the key is missing."""
    return case_when(
        (f"{expression} = {literal(key)}", literal(value))
        for key, value in mapping.items()
    )


def names_where(conditions: Mapping[str, str]) -> str:
    """Return an array of the names whose condition is true, preserving input order."""
    names = (
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"array_compact(array({', '.join(names)}))"
