"""Viewing categories.

The three categories the service counts, spelled exactly as producers write them.
Matching is exact: case and white space matter, and any other value counts in none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Known viewing categories: stopped before 10 %, before 90 %, watched to the end.
CATEGORIES = ("start_only", "half", "full")


def is_category(name: str, col: str = "view_category") -> Column:
    return F.col(col) == F.lit(name)


def category_flags(col: str = "view_category") -> list[Column]:
    """0/1 BIGINT flag per known category, to be summed."""
    return [F.when(is_category(c, col), F.lit(1)).otherwise(F.lit(0)).cast("long").alias(c)
            for c in CATEGORIES]


def category_counts(col: str = "view_category", prefix: str = "",
                    condition: Column | None = None) -> list[Column]:
    """Aggregate expressions counting views per known category (optionally filtered)."""
    out = []
    for c in CATEGORIES:
        test = is_category(c, col) if condition is None else (is_category(c, col) & condition)
        out.append(F.count_if(test).alias(f"{prefix}{c}"))
    return out


def progress_category(pct: Column) -> Column:
    """Category derived from the share watched: < 10 start_only, < 90 half, else full."""
    return (F.when(pct < 10, F.lit("start_only"))
            .when(pct < 90, F.lit("half"))
            .when(pct >= 90, F.lit("full")))
