"""Remove lines that nearly repeat another line of the corpus, found by MinHash."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.components import components
from lodestar.llm.overlap import verified
from lodestar.llm.shingles import MULTIPLIER, mixed, powers
from lodestar.llm.tables import SPACE, first_copies, join_checked, runs, slices, stored

#: Characters of a shingle. A changed word alters its own length and four shingles more, so that a line of
#: some 80 characters stays similar.
WIDTH = 5
#: Bands of rows each: lines of Jaccard similarity 0.75 share a band with probability 0.995.
BANDS, ROWS = 14, 4
#: Characters whose lines a worker holds at once, and whose signatures it builds at once: arrays of
#: the latter fit a processor's cache.
HELD_CHARS, SIGNED_CHARS = 1_000_000, 250_000
#: Band entries compared in one task.
TASK_ENTRIES = 1_000_000


def line_keys(text: Column) -> Column:
    """A hash of each line, regardless of case; 0 for lines without a word."""
    return F.transform(F.split(F.lower(text), "\n"),
                       lambda line: F.when(line.rlike(f"[^{SPACE}]"), F.xxhash64(line)).otherwise(0))


def windows(points: np.ndarray, width: int) -> np.ndarray:
    """A polynomial of each run of ``width`` code points, each made of the two halves of its run."""
    if width == 1:
        return points
    half = width // 2
    parts = windows(points, half)
    whole = parts[:-half] + parts[half:] * powers(half)[-1]
    return whole if width % 2 == 0 else whole[:-1] + points[width - 1:] * powers(width - 1)[-1]


def shingle_hashes(points: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` code points."""
    return mixed(windows(points, width) * MULTIPLIER)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


def signatures(text: str, width: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """MinHash signatures, ``size`` numbers each, of all lines of a text, and how many shingles each has.

    One hash of each shingle gives both its place in the signature and its value, the least of which
    is kept. Places that stay empty borrow from the next filled one. A line shorter than ``width`` is
    its own only shingle, padded with line feeds.
    """
    points = code_points(text + "\n" * width)
    hashes = shingle_hashes(points, width)[:len(text) + 1]
    ends = np.flatnonzero(points[:len(text) + 1] == 10)
    starts = np.r_[0, ends[:-1] + 1]
    counts = np.maximum(ends - starts - width + 1, 1)
    line = np.repeat(np.arange(len(starts)), counts)
    first = np.cumsum(counts) - counts
    hashes = hashes[np.arange(len(line)) + np.repeat(starts - first, counts)]
    distinct = np.sort((line.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    distinct = distinct[np.r_[True, distinct[1:] != distinct[:-1]]] >> np.uint64(44)
    n_shingles = np.bincount(distinct.astype(np.int64), minlength=len(starts))
    place = ((hashes >> np.uint64(40)) * np.uint64(size)) >> np.uint64(24)
    found = np.full(len(starts) * size, 2 ** 32 - 1, np.uint32)
    np.minimum.at(found, line * size + place.astype(np.int64), hashes.astype(np.uint32))
    found = found.reshape(-1, size)
    filled = np.where(np.tile(found, 2) < 2 ** 32 - 1, np.arange(2 * size), 2 * size)
    source = np.minimum.accumulate(filled[:, ::-1], axis=1)[:, ::-1][:, :size]
    borrowed = np.take_along_axis(found, source % size, axis=1).astype(np.uint64)
    return mixed(borrowed + ((source - np.arange(size)).astype(np.uint64) << np.uint64(32))), n_shingles


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One number per line and band, different from band to band."""
    bands = signature.reshape(len(signature), signature.shape[1] // rows, rows)
    return mixed((bands * powers(rows)).sum(axis=2, dtype=np.uint64) + np.arange(bands.shape[1], dtype=np.uint64))


def shared_bands(texts: DataFrame, n_lines: int, width: int, bands: int, rows: int) -> DataFrame:
    """``band, key, n, leader, leader_n`` of different lines that agree in a band; the leader has the least key.

    ``n`` counts a line's shingles, up to 65,535.
    """
    tasks = max(1, n_lines * bands // TASK_ENTRIES)

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, end in slices(batch["text"], HELD_CHARS):
                part = batch.iloc[start:end]
                keys, at = np.unique(np.concatenate(part["lines"].to_numpy()), return_index=True)
                keys, at = keys[keys != 0], at[keys != 0]
                signed = [signatures("\n".join(part["text"].iloc[a:b]), width, bands * rows)
                          for a, b in slices(part["text"], SIGNED_CHARS)]
                signature, n = (np.concatenate(x)[at] for x in zip(*signed))
                band = band_keys(signature, rows).ravel()
                key, n = np.repeat(keys, bands), np.repeat(np.minimum(n, 65_535).astype(np.uint16), bands)
                task = (band % np.uint64(tasks)).astype(np.int64)
                order = np.argsort(task, kind="stable")
                yield pd.DataFrame([(t, *(x[order[a:b]].tobytes() for x in (band, key, n)))
                                    for t, a, b in runs(task[order])],
                                   columns=["task", "band", "key", "n"])

    def match(table: pa.Table) -> pa.Table:
        band, key, n = (np.frombuffer(b"".join(table[c].to_pylist()), kind)
                        for c, kind in (("band", np.int64), ("key", np.int64), ("n", np.uint16)))
        order = np.lexsort((key, band))
        band, key, n = band[order], key[order], n[order].astype(np.int32)
        new = np.r_[True, (np.diff(band) != 0) | (np.diff(key) != 0)]
        band, key, n = band[new], key[new], n[new]
        start = np.flatnonzero(np.r_[True, np.diff(band) != 0])
        size = np.diff(np.r_[start, len(band)])
        many = np.repeat(size > 1, size)
        return pa.table({"band": band[many], "key": key[many], "n": n[many], "leader": np.repeat(key[start], size)[many],
                         "leader_n": np.repeat(n[start], size)[many]})

    ranges = texts.mapInPandas(emit, "task int, band binary, key binary, n binary")
    return stored(ranges.groupBy("task").applyInArrow(match, "band long, key long, n int, leader long, leader_n int"))


def similar_lines(docs: DataFrame, n_lines: int, width: int, percent: int) -> DataFrame:
    """``key, component`` of lines that are linked with a different line."""
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.lower(text).alias("text"), line_keys(text).alias("lines"))
    shared = shared_bands(texts, n_lines, width, BANDS, ROWS)

    def lines_of(roles: DataFrame, size: int) -> DataFrame:
        lines = texts.select(F.explode(F.arrays_zip(F.split("text", "\n").alias("line"), "lines")).alias("x"))
        wanted = join_checked(lines.select(F.col("x.line").cast("binary").alias("line"), F.col("x.lines").alias("key")),
                              stored(roles), ["key"], "inner")
        return wanted.groupBy("key", "a", "part").agg(F.first("line").alias("shingles"))

    def shingles(line: bytes) -> np.ndarray:
        return np.unique(shingle_hashes(code_points(line.decode().ljust(width, "\n")), width))

    def alike(n: str, other: str) -> Column:
        """Whether sets of these sizes can be similar enough."""
        return 100 * F.least(n, other) >= percent * F.greatest(n, other)

    exact = partial(verified, sets_of=lines_of, percent=percent, unpack=shingles)
    led = shared.where("key <> leader").where(alike("n", "leader_n")).select(F.col("leader").alias("a"), F.col("key").alias("b")).distinct()
    links = exact(led)
    joined = stored(components(links).withColumnRenamed("node", "key"))
    entries = join_checked(shared.select("band", "key", "n"), joined, ["key"], "left").withColumn(
        "component", F.coalesce("component", "key"))
    split = entries.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    unsettled = stored(entries.join(split.where("low < high").select("band"), "band"))
    a = unsettled.select("band", F.col("key").alias("a"), F.col("component").alias("low"), F.col("n").alias("a_n"))
    b = unsettled.select("band", F.col("key").alias("b"), F.col("component").alias("high"), F.col("n").alias("b_n"))
    crossing = a.join(b, "band").where("low < high").where(alike("a_n", "b_n")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    more = exact(crossing.distinct().join(led, ["a", "b"], "left_anti"))
    return components(links.union(more)).withColumnRenamed("node", "key")


def dedup_lines(docs: DataFrame, percent: int = 75, width: int = WIDTH) -> DataFrame:
    """``docs`` without lines that repeat or nearly repeat another, plus ``n_lines`` and ``n_removed``.

    Lines are similar if their sets of ``width``-character shingles, regardless of case, have a Jaccard
    similarity of ``percent`` or more. Of each group linked by similarity the line that comes first by
    ``doc_id`` and position stays. Candidates share a MinHash band; each is compared with its band's
    leader, then those of different groups that share a band with each other, all exactly.

    Lines without a word stay and count in ``n_lines``. A null text has no lines and stays null. Of
    rows equal in id and text one keeps its lines. Columns called ``n_lines`` or ``n_removed`` are replaced.
    """
    row = F.xxhash64("doc_id", "text").alias("row")
    rows = stored(docs.where("text is not null").select("doc_id", row, line_keys(F.col("text")).alias("keys")))
    lines = rows.select("doc_id", "row", F.posexplode("keys").alias("position", "key")).where("key <> 0")
    groups = stored(similar_lines(docs, rows.agg(F.sum(F.size("keys"))).first()[0] or 0, width, percent))
    named = join_checked(lines, groups, ["key"], "left").withColumn("component", F.coalesce("component", "key"))
    place = F.struct("doc_id", "row", "position")
    firsts = (named.groupBy("component").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("component", "first"))
    removed = (join_checked(named, stored(firsts), ["component"], "inner").where(place != F.col("first"))
               .groupBy("row").agg(F.collect_set("position").alias("positions")))
    whole = docs.select(F.struct("*").alias("doc"), row)
    repeated = stored(rows.groupBy("row").count().where("count > 1").select("row"))
    again = F.lit(False)
    if not repeated.isEmpty():
        copies = first_copies(join_checked(whole, repeated, ["row"], "left_semi"), "row")
        whole = join_checked(whole, repeated, ["row"], "left_anti").withColumn("is_first", F.lit(True)).unionByName(copies)
        again = ~F.col("is_first")
    parts = F.split("doc.text", "\n")
    worded = F.filter(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: F.get(parts, i).rlike(f"[^{SPACE}]"))
    edited = join_checked(whole, stored(removed), ["row"], "left").withColumn(
        "positions", F.when(again, worded).otherwise(F.col("positions")))
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("positions"))
    text = F.when(F.col("positions").isNull(), F.col("doc.text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(F.col("parts"), i)), "\n"))
    counts = {"n_lines": F.when(F.col("doc.text").isNull(), 0).otherwise(F.size("parts")),
              "n_removed": F.coalesce(F.size("positions"), F.lit(0))}
    same = [c for c in docs.columns if c not in counts]
    return edited.withColumn("parts", parts).select(
        *[(text if c == "text" else F.col("doc").getField(c)).alias(c) for c in same],
        *[c.cast("long").alias(n) for n, c in counts.items()])


def documents_with_new_lines(docs: DataFrame, percent: int = 75, width: int = WIDTH) -> DataFrame:
    """The edited documents with the columns of ``docs``, less those that lost every word.

    ``n_chars``, if there is such a column, follows the text.
    """
    edited = dedup_lines(docs, percent, width).where(
        (F.col("n_removed") == 0) | F.col("text").rlike(f"[^{SPACE}]"))
    new = {"n_chars": F.char_length("text").cast("long")}
    return edited.select(*[new.get(c, F.col(c)).alias(c) for c in docs.columns])
