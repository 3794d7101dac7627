"""PII detection by bootstrapped contextual pattern extraction, in pure Spark SQL.

Entities that match a format and pass its validation check are the seeds. Their surrounding words
are patterns, and patterns and identifier-like tokens form a bipartite graph. A pattern is trusted
if most of its instances are labelled with one kind; that label then propagates to its other
instances, which support more patterns in the next round (Brin, 1998; Agichtein and Gravano, 2000).

The texts are scanned once. Edges are deduplicated, so duplicate documents add no evidence and
create no hot keys. The graph stores hashes rather than raw identifiers.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from channelbook.functions.sql import array_of, case_when, literal
from channelbook.llm.corpus import rewrite_texts, row_key, materialize_table
from channelbook.llm.expressions import (
    concat_all,
    let,
    regex_match_spans,
    prefix_scan,
    struct_of,
)
from channelbook.operators.frames import aggregate, union_by_name
from channelbook.operators.lookups import broadcast_if_small


class PiiFormat(NamedTuple):
    """A PII regex, a character present in every match, and a SQL check on the match ``{0}``."""

    pattern: str
    hallmark: str
    check: str


_DIGITS = "regexp_replace({0}, '[^0-9]', '')"
_LUHN_TERM = "IF(back % 2 = 0, int(digit), int(digit) * 2 - IF(digit > '4', 9, 0))"
_LUHN_TERMS = f"transform(split(reverse({_DIGITS}), ''), (digit, back) -> {_LUHN_TERM})"
_PASSES_LUHN = f"aggregate({_LUHN_TERMS}, 0, (total, term) -> total + term) % 10 = 0"

# The possessive quantifiers and lookbehinds do not change what matches. They keep matching linear
# and avoid stack overflows on long runs of letters or digits.
BASE_FORMATS = {
    "email": PiiFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        "true",
    ),
    "ip": PiiFormat(
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        ".",
        "forall(split({0}, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    ),
    "card": PiiFormat(
        r"[0-9](?:[ -]?+[0-9])++",
        "",
        f"length({_DIGITS}) BETWEEN 14 AND 19 AND {_PASSES_LUHN}",
    ),
    "phone": PiiFormat(
        r"\+[0-9][ ().0-9-]+[0-9]", "+", f"length({_DIGITS}) BETWEEN 10 AND 15"
    ),
}

# Candidate identifiers: six or more consecutive characters including a digit or an @, with an
# optional dialling prefix.
_IDENTIFIER_CHAR = r"[\p{L}\p{N}._@/+-]"
_DIALLING_PREFIX = r"\+[0-9]{1,3} ?\([0-9]{1,4}\) ?"
_CANDIDATE_PATTERN = rf"(?<!{_IDENTIFIER_CHAR})(?={_IDENTIFIER_CHAR}*?[0-9@])(?:{_DIALLING_PREFIX})?{_IDENTIFIER_CHAR}{{5,}}[\p{{L}}\p{{N}}]"
# Seeds of the kind "secret": well-known API key formats, and values assigned to a credential name.
_API_KEY_PATTERN = (
    r"\A(?:AKIA[0-9A-Z]{16}|gh[opsu]_[0-9A-Za-z]{36}|xox[abp]-[0-9A-Za-z-]{10,})\z"
)
_CREDENTIAL_PREFIX_PATTERN = (
    r"""(?i)(?:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?\z"""
)

_WORD, _GAP = r"\p{L}++", r"[^\p{L}\p{N}]*+"
_CONTEXT_CHARS = 60
# Weight of an unlabelled instance as evidence against a pattern; one of another kind counts fully.
_UNKNOWN_WEIGHT = 0.25

_SPANS_SCHEMA = (
    "array<struct<start int, end int, kind string, is_base boolean, confidence double>>"
)


class PiiFindings(NamedTuple):
    """The result of ``find_personal_data``.

    ``documents`` has ``doc_id``, ``row_key`` and ``spans`` for each input row. A span has ``start``
    and ``end`` in code points, ``kind``, ``is_base`` and ``confidence``. ``patterns`` lists the
    trusted patterns with their ``kind`` and ``confidence``; ``_`` stands for the identifier.
    """

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    rounds: int = 3,
    min_confidence: float = 0.8,
) -> PiiFindings:
    """Detect the base PII formats in each full text, and infer more identifiers from context.

    Base spans are each kind's leftmost non-overlapping matches that pass validation; they are
    always retained. Additional seeds are secrets, tokens that match a base format once separated
    from adjacent digits, and the entities in ``seeds`` (``value``, ``kind``), which may introduce
    custom kinds.

    Spans are sorted by start and then by kind, base kinds first. Ties in evidence go to the
    alphabetically last kind. Each input row produces one output row, including duplicates and rows
    with a null id. Null or empty texts have no spans.
    """
    mentions = materialize_table(
        docs.select(row_key(), expr(_extract_mentions()).alias("mentions")), "mentions"
    )
    exploded = mentions.selectExpr("row_key", "inline(mentions)")
    edges = materialize_table(
        exploded.selectExpr("instance", "explode(patterns) AS pattern").distinct(),
        "edges",
    )
    user_seeds = (
        []
        if seeds is None
        else [seeds.selectExpr("xxhash64(value) AS instance", "kind")]
    )
    all_seeds = union_by_name(
        [exploded.select("instance", "kind"), *user_seeds]
    ).filter("kind IS NOT NULL")
    labels = materialize_table(
        _select_best_kind(all_seeds.withColumn("confidence", lit(1.0))), "instances"
    )
    labels, patterns = _bootstrap(edges, labels, rounds, min_confidence)

    inferred = (
        exploded.filter("kind IS NULL")
        .drop("kind")
        .join(broadcast_if_small(labels), "instance")
    )
    span = "struct(start, end, kind, is_base, confidence)"
    discovered = materialize_table(
        aggregate(inferred, ["row_key"], added=f"collect_set({span})"), "discovered"
    )
    seed_span = "struct(m.start, m.end, m.kind, m.is_base, 1D AS confidence)"
    seed_spans = (
        f"transform(filter(mentions, m -> m.kind IS NOT NULL), m -> {seed_span})"
    )
    spans = _sort_spans(
        f"concat(CAST({seed_spans} AS {_SPANS_SCHEMA}), coalesce(added, array()))"
    )
    joined = mentions.join(broadcast_if_small(discovered), "row_key", "left")
    return PiiFindings(
        joined.selectExpr("row_key.doc_id", "row_key", f"{spans} AS spans"), patterns
    )


def redact_personal_data(docs: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """Replace each span from ``find_personal_data`` with a placeholder such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans merge into one placeholder. Texts without
    spans, including nulls, are unchanged.
    """
    docs_with_pii = find_personal_data(docs, seeds).documents.filter("size(spans) > 0")
    spans = aggregate(docs_with_pii, ["row_key"], spans="first(spans)")
    return rewrite_texts(docs, spans, "concat('[', upper(span.kind), ']')")


def _bootstrap(
    edges: DataFrame, labels: DataFrame, rounds: int, min_confidence: float
) -> tuple[DataFrame, DataFrame]:
    """Alternate pattern scoring and label propagation for up to ``rounds`` iterations.

    Stops early when the number of trusted patterns is unchanged.
    """
    trusted_patterns = _score_patterns(edges, labels).limit(0)
    pattern_count = 0
    for _ in range(rounds):
        scored = _score_patterns(edges, labels)
        trusted_patterns = materialize_table(
            scored.filter(col("confidence") >= min_confidence), "patterns"
        )
        if pattern_count == (pattern_count := trusted_patterns.count()):
            break
        propagated = edges.join(broadcast_if_small(trusted_patterns), "pattern").drop(
            "pattern"
        )
        labels = materialize_table(
            _select_best_kind(labels.unionByName(propagated)), "instances"
        )
    return labels, trusted_patterns


def _score_patterns(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each pattern's dominant kind, with smoothed confidence ``weight / (total + 1)``."""
    labelled_edges = edges.join(broadcast_if_small(labels), "instance", "left")
    weight = f"sum(CAST(coalesce(confidence, {_UNKNOWN_WEIGHT}) AS decimal(7, 6)))"
    votes = aggregate(labelled_edges, ["pattern", "kind"], weight=weight)
    dominant_kind = "max(struct(weight, kind)) FILTER (WHERE kind IS NOT NULL)"
    totals = aggregate(votes, ["pattern"], main=dominant_kind, total="sum(weight)")
    confidence = "double(main.weight) / (double(total) + 1) AS confidence"
    return totals.selectExpr("pattern", "main.kind AS kind", confidence)


def _select_best_kind(candidate_labels: DataFrame) -> DataFrame:
    best_labels = aggregate(
        candidate_labels, ["instance"], best="max(struct(confidence, kind))"
    )
    return best_labels.select("instance", "best.*")


def _extract_mentions() -> str:
    """Build SQL for a text's base spans and the candidate identifiers not contained in any."""
    mention_arrays = []
    for kind, pii_format in BASE_FORMATS.items():
        matches = regex_match_spans("text", pii_format.pattern, _CONTEXT_CHARS)
        valid_matches = f"filter({matches}, m -> {pii_format.check.format('m.value')})"
        base_mentions = (
            f"transform({valid_matches}, m -> {_mention_struct(literal(kind), 'true')})"
        )
        mention_arrays.append(
            f"IF(contains(text, {literal(pii_format.hallmark)}), {base_mentions}, array())"
        )
    candidates = regex_match_spans("text", _CANDIDATE_PATTERN, _CONTEXT_CHARS)
    mention_arrays.append(
        f"transform({candidates}, m -> {_mention_struct(_seed_kind(), 'false')})"
    )

    ordered = f"array_sort({concat_all(mention_arrays)}, (a, b) -> {_span_comparator('int(NOT {}.is_base)')})"
    running_max_end = prefix_scan(
        "greatest({}, {})", "transform(ordered, m -> IF(m.is_base, m.end, 0))"
    )
    filtered = let(
        "reach",
        running_max_end,
        "filter(ordered, (m, nth) -> m.is_base OR m.end > reach[nth])",
    )
    return f"IF(text RLIKE '[0-9@]', {let('ordered', ordered, filtered)}, array())"


def _seed_kind() -> str:
    """Build SQL for the kind of token ``m``, or null if it is not a seed."""
    rules = []
    for kind, pii_format in BASE_FORMATS.items():
        anchored_pattern = literal(rf"\A(?:{pii_format.pattern})\z")
        rules.append(
            (
                f"m.value RLIKE {anchored_pattern} AND {pii_format.check.format('m.value')}",
                literal(kind),
            )
        )
    is_secret = f"m.value RLIKE {literal(_API_KEY_PATTERN)} OR m.before RLIKE {literal(_CREDENTIAL_PREFIX_PATTERN)}"
    return case_when([*rules, (is_secret, "'secret'")])


def _mention_struct(kind: str, is_base: str) -> str:
    """Build a SQL struct for the match ``m`` and its context patterns.

    The patterns are one word before, two words before, one word on each side, and two words after.
    """

    def extract_context(side: str, pattern: str) -> str:
        words = f"regexp_substr(lower(m.{side}), {literal(pattern)})"
        return f"regexp_replace({words}, {literal(r'\s+')}, ' ')"

    left_word, left_bigram = (
        extract_context("before", rf"(?:{_WORD}{_GAP}){{{n}}}\z") for n in (1, 2)
    )
    right_word, right_bigram = (
        extract_context("after", rf"\A(?:{_GAP}{_WORD}){{{n}}}") for n in (1, 2)
    )
    contexts = (
        (left_word, "''"),
        (left_bigram, "''"),
        (left_word, right_word),
        ("''", right_bigram),
    )
    patterns = ", ".join(
        f"concat({before}, '_', {after})" for before, after in contexts
    )
    return struct_of(
        start="m.start",
        end="m.end",
        kind=kind,
        is_base=is_base,
        instance="xxhash64(m.value)",
        patterns=f"array_compact(array({patterns}))",
    )


def _span_comparator(tie_break: str) -> str:
    """Build SQL comparing spans ``a`` and ``b`` by start, then by ``tie_break`` on span ``{}``."""
    key_a, key_b = (f"({span}.start, {tie_break.replace('{}', span)})" for span in "ab")
    return case_when([(f"{key_a} < {key_b}", "-1"), (f"{key_a} > {key_b}", "1")], "0")


def _sort_spans(spans: str) -> str:
    kind_rank = f"-array_position({array_of(reversed(BASE_FORMATS))}, {{}}.kind)"
    return f"array_sort({spans}, (a, b) -> {_span_comparator(kind_rank + ', {}.end')})"
