"""Euclidean distance as Column expressions.

Squares are summed one dimension at a time, left to right, then square-rooted, so Spark,
the NumPy kernels and the DuckDB statements agree bit for bit. With a known dimension the
sum is unrolled and stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_unrolled(a: Sequence[Column], b: Sequence[Column]) -> Column:
    acc = None
    for x, y in zip(a, b):
        term = (x - y) * (x - y)
        acc = term if acc is None else acc + term
    return acc


def euclidean_coords(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Distance between two points given as coordinate columns."""
    return F.sqrt(squared_unrolled(a, b))


def coords(features: Column, dim: int) -> list[Column]:
    return [features.getItem(i) for i in range(dim)]


def euclidean(a: Column, b: Column, dim: int | None = None) -> Column:
    """Distance between two ``array<double>`` points; unrolled when ``dim`` is known."""
    if dim:
        return euclidean_coords(coords(a, dim), coords(b, dim))
    sq = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(sq, F.lit(0.0).cast("double"), lambda s, x: s + x))


def double_sql(v: float) -> str:
    """A SQL double literal that parses to exactly ``v``."""
    text = repr(float(v))
    return f"{text}D" if text[-1].isdigit() else f"CAST('{text}' AS DOUBLE)"


def literal_distance_sql(features: str | Sequence[str], point: Sequence[float], dim: int) -> str:
    """SQL text of the distance from array column ``features`` (or one column per
    coordinate) to one fixed point."""
    if isinstance(features, str):
        xs = [f"{features}[{i}]" for i in range(dim)]
    else:
        xs = [f"`{c}`" for c in features]
    terms = [f"(({xs[i]} - {double_sql(point[i])}) * ({xs[i]} - {double_sql(point[i])}))" for i in range(dim)]
    acc = terms[0]
    for t in terms[1:]:
        acc = f"({acc} + {t})"
    return f"sqrt({acc})"


def euclidean_to_literal(features: str, point: Sequence[float], dim: int) -> Column:
    """Distance from every row's point (array column ``features``) to one fixed point."""
    return F.expr(literal_distance_sql(features, point, dim))
