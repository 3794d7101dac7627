"""Spark SQL expression builders for per-row arrays. All scale near-linearly with text length."""

from collections.abc import Iterable

from channelbook.functions.sql import literal


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body`` so it is evaluated once rather than per reference."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(op_template: str, values: str) -> str:
    """Build an inclusive prefix scan over non-negative integers, doubling the stride each step.

    ``op_template`` is a format string for a binary operation, such as ``{} + {}``.
    """
    step_expr = op_template.format(
        "own", "coalesce(get(so_far, place - shiftleft(1, power)), 0)"
    )
    powers = "sequence(0, int(log2(size(items) + 1)))"
    merge_lambda = f"(so_far, power) -> transform(so_far, (own, place) -> {step_expr})"
    return let("items", values, f"aggregate({powers}, items, {merge_lambda})")


def regex_match_spans(text: str, pattern: str, context_chars: int) -> str:
    """Extract leftmost non-overlapping matches as structs of ``start``, ``end`` and ``value``.

    Offsets are in code points. ``before`` and ``after`` contain up to ``context_chars`` characters
    of surrounding text, stopping at the adjacent match.
    """
    offset_deltas = (
        "transform(found, (value, nth) -> length(gaps[nth]) + length(value))"
    )
    match_struct = struct_of(
        start="ends[nth] - length(value)",
        end="ends[nth]",
        value="value",
        before=f"right(gaps[nth], {context_chars})",
        after=f"left(gaps[nth + 1], {context_chars})",
    )
    spans = let(
        "ends",
        prefix_scan("{} + {}", offset_deltas),
        f"transform(found, (value, nth) -> {match_struct})",
    )
    spans_with_gaps = let("gaps", f"split({text}, {literal(pattern)}, -1)", spans)
    matches = f"regexp_extract_all({text}, {literal(pattern)}, 0)"
    return let("found", matches, f"IF(size(found) = 0, array(), {spans_with_gaps})")


def replace_spans(text: str, spans: str, replacement: str) -> str:
    """Replace each span in ``text`` with ``replacement``, a SQL expression over ``span``.

    ``spans`` must be sorted by ``start``. Overlapping spans are merged and use the first span's
    replacement.
    """
    gap_starts = f"array_prepend({prefix_scan('greatest({}, {})', f'{spans}.end')}, 0)"
    gap = "array_join(slice(chars, resumes[nth] + 1, span.start - resumes[nth]), '')"
    segment = f"IF(span.start < resumes[nth], '', concat({gap}, {replacement}))"
    prefix = f"array_join(transform({spans}, (span, nth) -> {segment}), '')"
    rewritten_text = f"concat({prefix}, substring({text}, element_at(resumes, -1) + 1))"
    return let(
        "chars", f"split({text}, '')", let("resumes", gap_starts, rewritten_text)
    )


def struct_of(**fields: str) -> str:
    """Build a ``named_struct`` expression with one field per keyword argument."""
    struct_args = ", ".join(f"'{name}', {value}" for name, value in fields.items())
    return f"named_struct({struct_args})"


def concat_all(arrays: Iterable[str]) -> str:
    """Build an expression that concatenates the arrays in order."""
    return f"concat({', '.join(arrays)})"
