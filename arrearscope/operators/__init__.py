"""Table operators: DataFrame in, DataFrame out, column names as parameters."""

from arrearscope.operators import cleaning, drift, metrics, ordering, splitting

__all__ = ["cleaning", "drift", "metrics", "ordering", "splitting"]
