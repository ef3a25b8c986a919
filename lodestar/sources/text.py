"""Raw text scans: positional export lines, point lines and raw files on disk.

Validation happens in the projection that produces the typed columns, so every line gets
exactly one outcome: a typed row or a quarantine reason. Nothing is parsed in Python.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A plain 32-bit integer field: optional minus and digits only, checked before the cast.
PLAIN_INT = r"^-?[0-9]+\z"
# A decimal or scientific-notation number after trimming spaces (no NaN or infinity words).
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

TRANSACTION_FIELDS = {"product_id": 1, "quantity": 3, "customer_id": 6, "country": 7}
# Dimension of the points in a file, by file-name prefix.
POINT_DIMENSIONS = {"points/coords-": 2, "points/detector7d-": 7}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into (line_id, file_name, line_no, line), numbering lines per file.

    Each file split is numbered in read order; a split's offset is the line count of the
    earlier splits of its file, from a small per-split table.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"))
    splits = raw.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    in_file = Window.partitionBy("file_name").orderBy("_block")
    splits = splits.withColumn(
        "_off", F.coalesce(F.sum("_n").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = raw.join(F.broadcast(splits), ["file_name", "_block"]).withColumn(
        "line_no", (F.col("_off") + F.col("_mid") - F.col("_m0") + 1).cast("int"))
    return numbered.select(F.xxhash64("file_name", "line_no").alias("line_id"), "file_name", "line_no", "line")


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def _plain_int(field: Column) -> Column:
    return F.coalesce(field.rlike(PLAIN_INT) & field.try_cast("int").isNotNull(), F.lit(False))


def parse_transactions(lines: DataFrame) -> DataFrame:
    """Every export line with its typed fields and ``reason`` (null when the line is valid).

    Split on every comma, quotes not special; valid lines have at least eight fields and
    plain integers in fields 3 and 6.
    """
    fields = F.split(_strip_cr(F.col("line")), ",", -1)
    staged = lines.withColumn("_f", fields)
    f = {name: F.get(F.col("_f"), pos) for name, pos in TRANSACTION_FIELDS.items()}
    reason = (F.when(F.size("_f") < 8, F.lit("short"))
              .when(~_plain_int(f["quantity"]), F.lit("bad_quantity"))
              .when(~_plain_int(f["customer_id"]), F.lit("bad_customer")))
    return staged.select(
        "line_id", "file_name", "line_no", "line",
        f["product_id"].alias("product_id"),
        f["quantity"].try_cast("int").alias("quantity"),
        f["customer_id"].try_cast("int").alias("customer_id"),
        f["country"].alias("country"),
        reason.alias("reason"))


def read_transactions(lines: DataFrame) -> DataFrame:
    """Typed transactions of the lines that parse; the others leave no row."""
    return (parse_transactions(lines).where(F.col("reason").isNull())
            .select("line_id", "file_name", "line_no", "product_id", "quantity", "customer_id", "country"))


def transaction_line_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that fail positional parsing, each with its first failure reason."""
    return (parse_transactions(lines).where(F.col("reason").isNotNull())
            .select("line_id", "file_name", "line_no", "line", "reason"))


def _dimension(file_name: Column, dims: Mapping[str, int]) -> Column:
    expr = F.lit(None).cast("int")
    for prefix, dim in dims.items():
        expr = F.when(file_name.startswith(prefix), F.lit(dim)).otherwise(expr)
    return expr


def parse_points(lines: DataFrame, dims: Mapping[str, int] = POINT_DIMENSIONS) -> DataFrame:
    """Every point line with ``features`` and ``reason`` (null when valid).

    Reasons, first that applies: empty, not_number, not_finite, wrong_dimension. Files
    without a dimension rule accept any number of fields.
    """
    fields = F.transform(F.split(F.col("line"), ",", -1), lambda s: F.trim(s))
    staged = lines.withColumn("_f", fields).withColumn(
        "_v", F.transform("_f", lambda s: s.try_cast("double")))
    dim = _dimension(F.col("file_name"), dims)
    reason = (F.when(F.trim(F.col("line")) == "", F.lit("empty"))
              .when(F.exists("_f", lambda s: ~s.rlike(NUMBER)), F.lit("not_number"))
              .when(F.exists("_v", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))),
                    F.lit("not_finite"))
              .when(dim.isNotNull() & (F.size("_f") != dim), F.lit("wrong_dimension")))
    return staged.select("line_id", "file_name", "line_no", "line",
                         F.col("_v").alias("features"), reason.alias("reason"))


def read_points(lines: DataFrame, dims: Mapping[str, int] = POINT_DIMENSIONS) -> DataFrame:
    """Valid point lines as (point_id = line_id, file_name, line_no, features)."""
    return (parse_points(lines, dims).where(F.col("reason").isNull())
            .select(F.col("line_id").alias("point_id"), "file_name", "line_no", "features"))


def point_line_quarantine(lines: DataFrame, dims: Mapping[str, int] = POINT_DIMENSIONS) -> DataFrame:
    """Point lines that fail parsing, with the first reason."""
    return (parse_points(lines, dims).where(F.col("reason").isNotNull())
            .select("line_id", "file_name", "line_no", "line", "reason"))


def vector_reason(features: Column, dim: int) -> Column:
    """Why a feature vector is not a valid ``dim``-point, or null when it is."""
    return (F.when(features.isNull(), F.lit("null_vector"))
            .when(F.size(features) != dim, F.lit("wrong_dimension"))
            .when(F.exists(features, lambda v: v.isNull()), F.lit("null_element"))
            .when(F.exists(features, lambda v: F.isnan(v) | (F.abs(v) == float("inf"))),
                  F.lit("not_finite")))


def validate_vectors(events: DataFrame, dim: int = 7, id_col: str = "event_id") -> DataFrame:
    """Every event with ``valid`` and ``reason``; repeated vectors are both valid."""
    reason = vector_reason(F.col("features"), dim)
    return events.select(id_col, "run_no", reason.isNull().alias("valid"), reason.alias("reason"))
