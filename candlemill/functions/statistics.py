"""Aggregate expressions that remain well defined for constant and single-row groups.

Merging partial moments can give a constant column a tiny non-zero variance, so constant columns
are detected by comparing the minimum with the maximum instead.
"""


def has_distinct_values(column: str) -> str:
    """Return a predicate that checks whether the group has at least two distinct values."""
    return f"(min({column}) < max({column}))"


def sample_stddev(column: str) -> str:
    """Return an expression for the sample standard deviation.

    The result is null for a single value, 0 for a constant column and infinity on overflow.
    """
    stddev = f"nanvl(stddev({column}), double('inf'))"
    return f"CASE WHEN {has_distinct_values(column)} THEN {stddev} WHEN count({column}) > 1 THEN 0 END"


def coefficient_of_variation_pct(column: str) -> str:
    """Return an expression for the coefficient of variation, as a percentage."""
    return f"100 * try_divide({sample_stddev(column)}, avg({column}))"


def correlation(x: str, y: str) -> str:
    """Return an expression for the Pearson correlation, null if either column is constant.

    ``x`` and ``y`` must be null on the same rows.
    """
    pearson = f"try_divide(covar_samp({x}, {y}), stddev({x}) * stddev({y}))"
    return f"CASE WHEN {has_distinct_values(x)} AND {has_distinct_values(y)} THEN {pearson} END"
