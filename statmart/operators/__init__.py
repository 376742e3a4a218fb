"""DataFrame -> DataFrame building blocks the queries are declared with."""

from statmart.operators.aggregate import present_rows, rank_within, share_of_total, total_by

__all__ = ["present_rows", "rank_within", "share_of_total", "total_by"]
