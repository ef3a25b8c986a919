"""Load raw sales exports into a typed sales table, file by file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.sources.tables import content_digest, read_table, store_path, stored
from lodestar.streaming.tables import VersionedTable, complete_versions

SALE = ("line_id long, file_name string, invoice_no string, stock_code string, title string, quantity int, "
        "sale_ts timestamp_ntz, unit_price double, customer_id int, country string")


def whole_number(field: Column) -> Column:
    """A 32-bit whole number, perhaps with spaces around it and a ``.0`` behind it; null for anything else."""
    return F.regexp_extract(field, r"^ *(-?[0-9]+)(\.0)? *\z", 1).try_cast("int")


def parsed_sales(lines: DataFrame) -> DataFrame:
    """The typed fields of every export line and the ``reason`` why it can't be used, null if it can.

    The first two and the last five commas separate fields; all between them is the title, commas included.
    """
    parts = F.split(F.regexp_replace("line", r"\r\z", ""), ",")
    cut = lines.select("line_id", "file_name", "line_no", parts.alias("f")).withColumn("n", F.size("f"))

    def last(i: int) -> Column:
        return F.get("f", F.col("n") - i)

    title = F.array_join(F.slice("f", 3, F.greatest(F.col("n") - 7, F.lit(0))), ",")
    quoted = title.rlike(r'(?s)^".*"\z') & (F.char_length(title) > 1)
    blank = last(2).rlike(r"^ *\z")
    typed = cut.select(
        "line_id", "file_name", "line_no", "n", F.get("f", F.lit(0)).alias("invoice_no"), F.get("f", F.lit(1)).alias("stock_code"),
        F.when(quoted, F.substring(title, F.lit(2), F.char_length(title) - 2)).otherwise(title).alias("title"),
        whole_number(last(5)).alias("quantity"),
        F.when(last(4).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"), last(4).try_cast("timestamp_ntz")).alias("sale_ts"),
        F.when(last(3).rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), last(3).try_cast("double")).alias("unit_price"),
        whole_number(last(2)).alias("customer_id"), last(1).alias("country"), blank.alias("anonymous"))
    reason = F.when(F.col("n") < 8, "fields")
    for field in ("quantity", "sale_ts", "unit_price"):
        reason = reason.when(F.col(field).isNull(), field)
    reason = reason.when(F.col("customer_id").isNull() & ~F.col("anonymous"), "customer_id")
    return typed.withColumn("reason", reason).drop("n", "anonymous")


class SalesTable:
    """A sales table by month of sale, with a ledger of the files it was loaded from.

    Every load writes its files' rows under its own name (``sales/month=M/load=L``), then a new version of the
    ledger, which names the load that holds each file. A file loaded again so replaces its rows at once, and a
    load that stopped halfway counts for nothing. Rejected lines are kept likewise in ``rejected``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.ledger = VersionedTable(spark, f"{self.root}/ledger", ["file_name"])

    def load(self, lines: DataFrame) -> int:
        """Load the files that are new or changed; returns how many. Takes ``line_id, file_name, line_no, line``."""
        row = F.xxhash64("line_id", "line_no", "line").cast("decimal(38,0)")
        files = stored(lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"), F.sum(row).alias("digest")))
        known = self.ledger.current()
        if known is not None:
            files = stored(files.join(known.select("file_name", "n", "digest"), ["file_name", "n", "digest"], "left_anti"))
        n_files = files.count()
        if n_files:
            version = len(complete_versions(self.spark, self.ledger.root)) + 1
            name = f"{version}-{content_digest(files)}"
            parsed = parsed_sales(lines.join(files.select("file_name"), "file_name", "left_semi")).withColumn("load", F.lit(name))
            month = F.date_format("sale_ts", "yyyy-MM").alias("month")
            self._write(parsed.where("reason is null").select("*", month).drop("line_no", "reason"), "sales", ["month", "load"])
            self._write(parsed.where("reason is not null").select("file_name", "line_no", "line_id", "reason", "load"), "rejected", ["load"])
            self.ledger.upsert(files.withColumn("load", F.lit(name)), version)
        return n_files

    def _write(self, rows: DataFrame, table: str, by: list[str]) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(f"{self.root}/{table}")

    def _current(self, table: str, schema: str) -> DataFrame:
        loads = self.ledger.current()
        if loads is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(f"{schema}, load string").parquet(f"{self.root}/{table}").join(
            loads.select("file_name", "load"), ["file_name", "load"])

    def sales(self) -> DataFrame:
        columns = [c.split()[0] for c in SALE.split(", ")]
        return self._current("sales", SALE).select(*columns)

    def rejected(self) -> DataFrame:
        """``file_name, line_no, line_id, reason`` of the lines that are no sales."""
        return self._current("rejected", "file_name string, line_no int, line_id long, reason string").drop("load")


def sales_export_load(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Bring the sales table up to date with the export files and return it."""
    table = SalesTable(spark, store_dir or store_path(spark, "sales_export_load", data_dir))
    table.load(read_table(spark, data_dir, "invoice_text"))
    return table.sales()
