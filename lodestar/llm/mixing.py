"""Mix the sources of a corpus to target weights, measured in words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.tables import SPACE, WORD, with_running_total

MAX_EPOCHS = 3


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source: ``group, source, source_size`` plus ``target``.

    Sources in code-point order, null last, take the weights in turn. All words of the corpus are
    shared out by weight; a target stops at ``max_epochs`` times its source's size and the rest is
    shared again. With n sources at their limit, the others' common level is (all words - the
    limits) / (their weights); the true level is the highest of these over n, with the sources
    sorted by the level at which they reach their limit.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), "group")
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    left = F.sum("source_size").over(everything) - F.coalesce(
        F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    return (sizes
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
            .withColumn("limit", F.lit(float(max_epochs)) * F.col("source_size"))
            .withColumn("level", left / open_weight)
            .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
            .select("group", "source", "source_size", "target"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = MAX_EPOCHS,
        carry: Column | None = None) -> DataFrame:
    """How many words of each document the mix takes.

    Documents get a random key (a hash of id and text) and are taken in its order until their
    source's target is met: whole epochs first, then a last part that is cut at the exact word.
    Returns ``doc_id, source, size, source_size, target, taken`` (and ``doc``, the value of
    ``carry``): ``taken`` may be up to ``max_epochs`` times ``size``.

    Null and blank texts have no words and are never taken. A null source is a source of its own.
    Repeated rows and ids are separate documents. An empty table gives no rows.
    """
    extra = {} if carry is None else {"doc": carry}
    rows = docs.select(
        F.col("doc_id"), F.col("source"), *[c.alias(n) for n, c in extra.items()],
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("null")).alias("group"),
        F.xxhash64("doc_id", "text").alias("key"))
    sizes = rows.groupBy("group").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_epochs)
    ordered = with_running_total(rows, "group", "key", "size", "before", docs.count(),
                                 targets.drop("source"))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    last = F.greatest(F.lit(0), F.least("size", budget - epochs * F.col("source_size") - F.col("before")))
    return ordered.select("doc_id", "source", "size", "source_size", "target",
                          (epochs * F.col("size") + last).cast("long").alias("taken"), *extra)


def leading_words(text: Column, n: Column) -> Column:
    """The first ``n`` words of a text with the white space between them."""
    pieces = F.split(F.regexp_replace(text, f"^[{SPACE}]+", ""), f"(?<=[{SPACE}])(?=[^{SPACE}])")
    return F.regexp_replace(F.array_join(F.slice(pieces, 1, n), ""), f"[{SPACE}]+$", "")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1),
                    max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document taken several times stands in as many rows; the one at which its source's target
    is met is cut there. ``n_chars``, if there is such a column, follows the text.
    """
    taken = mix(docs, weights, max_epochs, carry=F.struct("*")).where("taken > 0")
    copies = taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")))))
    words = F.least(F.col("size"), F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    text = F.when(words == F.col("size"), F.col("doc.text")).otherwise(leading_words(F.col("doc.text"), words))
    whole = copies.select("doc", text.alias("new_text"))
    new = {"text": F.col("new_text"), "n_chars": F.char_length("new_text").cast("long")}
    return whole.select(*[new.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])
