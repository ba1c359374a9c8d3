"""SQL expressions for dense vectors stored in array columns."""

from __future__ import annotations


def is_valid_vector(vector: str, size: int) -> str:
    """Check whether the vector has exactly `size` finite values, not all zero.

    NaN sorts above infinity, so the check on the maximum rejects it. `array_contains` returns
    null instead of false when the array contains a null, which rejects missing values.
    """
    min_expr = f"array_min({vector})"
    max_expr = f"array_max({vector})"
    return (
        f"coalesce(size({vector}) = {size} AND {max_expr} < float('inf') "
        f"AND NOT array_contains({vector}, float('-inf')) AND ({min_expr} != 0 OR {max_expr} != 0), false)"
    )


def length(vector: str) -> str:
    """Compute the L2 norm in double precision."""
    return f"sqrt(aggregate({vector}, 0D, (total, x) -> total + double(x) * x))"


def l2_normalize(vector: str) -> str:
    """Scale the vector to unit length. The outer `transform` computes the norm only once."""
    return f"transform(array({length(vector)}), norm -> transform({vector}, x -> x / norm))[0]"


def squared_distance(left: str, right: str) -> str:
    """Compute the squared Euclidean distance between two vectors of equal size."""
    diffs = f"zip_with({left}, {right}, (x, y) -> x - y)"
    return f"aggregate({diffs}, 0D, (total, gap) -> total + gap * gap)"
