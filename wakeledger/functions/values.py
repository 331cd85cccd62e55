"""Helpers for complex-typed columns: array literals and struct sort keys."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is a single node in the query plan, regardless of its length."""
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def nulls_last_key(*columns: str) -> Column:
    """Build a struct of the column values that sorts like ``ORDER BY columns NULLS LAST``.

    Aggregate it with ``min`` or ``max`` to select one row per group. Unlike a ranking window, this
    allows map-side partial aggregation, so a skewed key never sends all its rows to one task.
    """
    fields = ", ".join(f"`{name}` IS NULL AS `no_{name}`, `{name}`" for name in columns)
    return expr(f"struct({fields})")
