"""Numeric expressions whose results don't depend on how rows are partitioned."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The mean of identical doubles can fall slightly below them due to floating-point error, so
# differences within this tolerance are ignored.
ROUNDING_TOLERANCE = 1e-9


def total(column: str) -> Column:
    """Sum a column, treating nulls as 0 and keeping the column name."""
    return F.expr(f"coalesce(sum({column}), 0) AS {column}")


def money_mean(amount: str, count: str) -> Column:
    """Divide an exact monetary amount by a count, returning null if the count is 0.

    Dividing whole cents rounds only once, so equal means produce identical doubles and tie.
    """
    return F.expr(f"try_divide(double({amount} * 100), 100D * {count})")


def exceeds_threshold(value: str, threshold: str) -> Column:
    """Check whether a value exceeds a computed threshold by more than the rounding tolerance."""
    return F.col(value) - F.col(threshold) > ROUNDING_TOLERANCE


def percent_of(part: str, whole: str) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is 0."""
    return F.expr(f"try_divide(100D * {part}, {whole})")


def wilson_lower_bound(successes: str, trials: str, z_score: float) -> Column:
    """Return the lower bound of the Wilson score interval for ``successes`` in ``trials``."""
    n_successes = F.col(successes).cast("double")
    n_trials = F.col(trials)
    z_squared = z_score**2
    margin = z_score * F.sqrt(
        n_successes * (n_trials - n_successes) / n_trials + z_squared / 4
    )
    return (n_successes + z_squared / 2 - margin) / (n_trials + z_squared)


def format_percent(value: str) -> Column:
    """Format a percentage with two decimals, such as ``12.50%``, rounding half up."""
    return F.expr(
        f"concat(cast(cast({value} AS decimal(38, 10)) AS decimal(30, 2)), '%')"
    )
