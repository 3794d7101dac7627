"""SQL expressions for the string columns of order exports."""

from channelbook.functions.sql import literal, is_in

# Placeholders that export tools and spreadsheets write for missing values.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

PHONE_LENGTH = 10


def is_present(text: str) -> str:
    """Check whether a string is neither null nor a null marker."""
    return f"({text} IS NOT NULL AND NOT {is_in(text, NULL_MARKERS)})"


def missing_as_null(text: str) -> str:
    """Replace null markers with null, without trimming whitespace."""
    return f"IF({is_in(text, NULL_MARKERS)}, NULL, {text})"


def normalize_code(code: str) -> str:
    """Lowercase a voucher code, since customers enter codes with inconsistent casing."""
    return f"lower({code})"


def normalize_phone(phone: str) -> str:
    """Strip any trunk or country prefix by keeping at most the last ``PHONE_LENGTH`` characters."""
    return f"right({phone}, {PHONE_LENGTH})"


def text_prefix(text: str, length: int) -> str:
    """Return the first ``length`` characters, or the whole string if it is shorter."""
    return f"left({text}, {length:d})"


def has_voucher(code: str) -> str:
    """Check whether the row has a voucher code."""
    return f"({code} IS NOT NULL)"


def tag_contains(lowercase_tag: str, substring: str) -> str:
    """Check whether a lowercase tag contains the substring; false for null."""
    return f"coalesce(contains({lowercase_tag}, {literal(substring.lower())}), false)"


def code_starts_with(normalized_code: str, prefix: str) -> str:
    """Check whether a normalized code starts with the prefix; false for null."""
    return f"coalesce(startswith({normalized_code}, {literal(prefix.lower())}), false)"


def is_numeric_campaign(utm_campaign: str) -> str:
    """Check whether the campaign is all Unicode digits, like a paid-search ID; false for null."""
    return rf"coalesce({utm_campaign} RLIKE r'\A\p{{Nd}}+\z', false)"
