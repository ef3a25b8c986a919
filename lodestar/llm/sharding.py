"""Spread documents over shards by vector bin packing, balancing bytes, tokens and rows at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.tables import WORD, stored, with_running_total

#: Groups placed by one task; each block of groups fills all shards evenly.
GROUPS_PER_BLOCK = 20_000

#: Groups above the first part of a shard are placed before all others, with the whole table in view; those
#: above the second cannot stay whole in near-equal shards and are split.
LARGE_PART, SPLIT_PART = 1 / 64, 1 / 2

SIZES = ["size", "tokens", "rows"]


def place(items: np.ndarray, bins: int, total: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """The bin of each item (rows of sizes), largest items first; ``residual`` is updated.

    An item goes where the dot product of its sizes and the bin's residual capacities is highest,
    all measured in shares of a bin; the lowest bin wins ties.
    """
    shares = items * (bins / np.maximum(total, 1))
    chosen = np.empty(len(items), dtype=np.int32)
    for i in np.argsort(-shares.max(axis=1), kind="stable"):
        best = int((residual @ shares[i]).argmax())
        chosen[i] = best
        residual[best] -= shares[i]
    return chosen


def assign_shards(docs: DataFrame, n_shards: int = 16) -> DataFrame:
    """A shard and a slot for every document: ``doc_id, size, tokens, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus 1 and ``tokens`` its words. Documents of equal text
    form a group and stay together, unless the group is larger than half a shard and is split by
    a hash of the id. Large groups are placed first. Blocks of random groups are then packed
    independently; as each block fills the room left in the shards evenly, so does their sum. Slots number a shard's documents without gaps, in random order.

    A null text counts as an empty one. Repeated rows and ids are separate documents of one group.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("tokens"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"), F.xxhash64("doc_id", text).alias("key")))
    total = np.array([x or 0 for x in rows.agg(F.sum("size"), F.sum("tokens"), F.count(F.lit(1))).first()], float)
    n_rows, shard_size = int(total[2]), max(1.0, total[0] / n_shards)
    most = shard_size * SPLIT_PART
    # At most two groups a shard can be as large as that.
    large = rows.groupBy("group").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > most)
    parts = rows.join(F.broadcast(large), "group", "left").withColumn(
        "part", F.when(F.col("bytes").isNull(), 0).otherwise(
            F.pmod(F.xxhash64("key"), F.ceil(F.col("bytes") / most))).cast("int")).drop("bytes")
    groups = parts.groupBy("group", "part").agg(
        F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows"))
    groups = stored(groups)
    blocks = max(1, -(-n_rows // GROUPS_PER_BLOCK))
    is_large = F.col("size") > shard_size * LARGE_PART
    # At most 64 for each shard.
    large = groups.where(is_large).orderBy("group", "part").toPandas()
    residual = np.ones((n_shards, len(SIZES)))
    bins = place(large[SIZES].to_numpy(float), n_shards, total, residual)
    first = docs.sparkSession.createDataFrame(
        [(g, p, int(b)) for g, p, b in zip(large["group"].tolist(), large["part"].tolist(), bins)],
        "group long, part int, shard int")
    room = np.maximum(residual, 0) / np.maximum(residual.mean(axis=0), 1e-9)

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["group", "part"], ignore_index=True)
        items = block[SIZES].to_numpy(float)
        # Shards take turns at being the first bin, so that ties don't add up over the blocks.
        turn = int(block["block"][0]) % n_shards
        bins = place(items, n_shards, items.sum(axis=0), np.roll(room, -turn, axis=0))
        return block[["group", "part"]].assign(shard=((bins + turn) % n_shards).astype("int32"))

    placed = (groups.where(~is_large).withColumn("block", F.pmod(F.xxhash64("group", "part"), F.lit(blocks)).cast("int"))
              .groupBy("block").applyInPandas(pack, "group long, part int, shard int")).unionByName(first)
    located = parts.join(placed, ["group", "part"]).withColumn("one", F.lit(1))
    return with_running_total(located, "shard", "key", "one", "slot", n_rows).select(
        "doc_id", "size", "tokens", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))
