"""SQL expressions for monetary amounts, ratios and unit counts.

Amounts stay decimal until presentation, so sums are exact regardless of row order.
"""


def clean_amount_text(text: str) -> str:
    """Strip thousands separators and surrounding spaces from a manually entered amount."""
    return f"trim(replace({text}, ',', ''))"


def parse_amount(text: str) -> str:
    """Parse an amount such as ``-1,200.50`` as a decimal; null if blank or invalid."""
    cleaned = clean_amount_text(text)
    pattern = r"\A-?[0-9]{1,12}(\.[0-9]{1,2})?\z"
    return (
        f"IF({cleaned} RLIKE r'{pattern}', try_cast({cleaned} AS decimal(14, 2)), NULL)"
    )


def scale_currency(amount: str, factor: int) -> str:
    """Convert an amount to a smaller currency unit by multiplying it by ``factor``."""
    return amount if factor == 1 else f"({amount} * {factor:d})"


def has_discount(amount: str) -> str:
    """Check whether the discount is non-zero or null, since null does not rule out a discount."""
    return f"({amount} IS DISTINCT FROM 0)"


def nan_as_null(number: str) -> str:
    """Replace NaN with null so that it does not propagate through sums."""
    return f"nanvl({number}, NULL)"


def fill_zero(number: str) -> str:
    """Replace null with 0."""
    return f"coalesce({number}, 0)"


def sum_or_zero(number: str) -> str:
    """Sum the non-null values, returning 0 if there are none."""
    return fill_zero(f"sum({number})")


def ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is 0 or either operand is null."""
    return f"try_divide(double({numerator}), double({denominator}))"


def safe_ratio(numerator: str, denominator: str) -> str:
    """Return a ratio for reporting: 0 if the denominator is 0, null if either operand is null."""
    divides_by_zero = f"({denominator}) = 0 AND ({numerator}) IS NOT NULL"
    return f"IF({divides_by_zero}, 0D, {ratio(numerator, denominator)})"


def truncate_units(number: str) -> str:
    """Truncate toward zero after rounding to six decimal places, so 41.9999999 becomes 42."""
    rounded = f"round({number}, 6)"
    return f"({rounded} - {rounded} % 1)"


def array_sum(numbers: str) -> str:
    """Sum an array of doubles, returning 0 for an empty array and null for a null array."""
    return f"aggregate({numbers}, 0D, (total, number) -> total + number)"


def format_plain_number(number: str) -> str:
    """Format a double losslessly, avoiding scientific notation (``6.2E7``) for large values."""
    decimal_text = rf"regexp_replace(string(try_cast({number} AS decimal(38, 10))), r'\.?0+\z', '')"
    return f"coalesce(IF(abs({number}) >= 1e7, {decimal_text}, NULL), string({number}))"
