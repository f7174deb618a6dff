"""Safe arithmetic expressions that use null for missing results instead of errors, NaN or infinity."""

INFINITY = "double('inf')"
NAN = "double('nan')"


def finite_or_null(value: str) -> str:
    """Return the value if it is finite, otherwise null.

    Modulo infinity preserves finite numbers and turns the rest into NaN. Unlike CASE, it references the value only
    once, so nested expressions stay small and a window aggregate inside it is not evaluated twice.
    """
    return f"nanvl(({value}) % {INFINITY}, NULL)"


def is_finite(value: str) -> str:
    """Return true for finite numbers, false for NaN and infinity, and null for null."""
    return f"(abs({value}) < {INFINITY})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning null on null input, division by zero or overflow."""
    return finite_or_null(f"try_divide({numerator}, {denominator})")


def divide_or_zero(numerator: str, denominator: str) -> str:
    """Divide two counts, returning 0.0 if the denominator is zero."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def relative_change(later: str, earlier: str) -> str:
    """Compute the simple return from ``earlier`` to ``later``."""
    return f"({safe_divide(later, earlier)} - 1)"


def array_sum(values: str) -> str:
    """Sum an array as a double, returning null if any element is null."""
    return f"aggregate({values}, 0D, (total, term) -> total + term)"


def sigmoid(margin: str) -> str:
    """Convert a log-odds margin to a probability."""
    return f"(1 / (1 + exp(-({margin}))))"


def clamp_correlation(value: str) -> str:
    """Clamp a correlation to [-1, 1] to correct floating-point error, preserving nulls."""
    return f"CASE WHEN abs({value}) > 1 THEN sign({value}) ELSE {value} END"
