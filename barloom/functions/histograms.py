"""SQL expressions for equal-width histograms and the population stability index (PSI)."""

from barloom.functions.numeric import array_sum
from barloom.functions.sql import array_of, literal

# Smoothing term added to every bin proportion, so the logarithm stays finite when a bin is empty in either sample.
MIN_BIN_PROPORTION = 1e-6


def bin_edge(index: str, low: str, high: str, num_bins: int) -> str:
    """Return the lower edge of the bin at ``index``."""
    return f"({index} * (({high} - {low}) / {num_bins}) + {low})"


def equal_width_bin(value: str, low: str, high: str, num_bins: int) -> str:
    """Return the zero-based bin index of a value. The maximum and out-of-range values go to the outermost bins.

    The index is the number of inner edges at or below the value. Unlike dividing by the bin width, this guarantees
    that a value exactly on an edge is assigned to the upper bin.
    """
    return " + ".join(
        f"int({value} >= {bin_edge(str(index), low, high, num_bins)})"
        for index in range(1, num_bins)
    )


def bin_counts(num_bins: int, weight: str) -> str:
    """Aggregate rows into an array of counts per ``bin``, where each input row represents ``weight`` values."""
    return array_of(f"sum(IF(bin = {index}, {weight}, 0))" for index in range(num_bins))


def population_stability_index(
    base_counts: str, base_size: str, current_counts: str, current_size: str
) -> str:
    """Compute the PSI between two arrays of bin counts, or null if either sample is empty."""
    base_pct = f"(try_divide(in_base, {base_size}) + {literal(MIN_BIN_PROPORTION)})"
    current_pct = (
        f"(try_divide(in_current, {current_size}) + {literal(MIN_BIN_PROPORTION)})"
    )
    term = f"({current_pct} - {base_pct}) * ln({current_pct} / {base_pct})"
    return array_sum(
        f"zip_with({base_counts}, {current_counts}, (in_base, in_current) -> {term})"
    )
