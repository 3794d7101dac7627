"""User-facing errors and parameter validation."""


class InputError(ValueError):
    """Raised when an input table, column or setting is missing or invalid."""


def require_at_least(lower_bound: int, **values: int) -> None:
    """Raise ``InputError`` if any of the given job parameters is below ``lower_bound``."""
    for name, value in values.items():
        if value < lower_bound:
            raise InputError(f"{name} must be at least {lower_bound}, not {value}")
