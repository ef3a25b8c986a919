"""Join documents whose sets of word shingles overlap, by adaptive multi-match prefixes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.components import components
from lodestar.llm.overlap import ROLE, packed, verified
from lodestar.llm.shingles import mixed, word_shingles
from lodestar.llm.tables import first_copies, join_checked, runs, slices, stored

#: The most frequent shingles whose frequency orders the prefixes; the size of a broadcast table.
FREQUENT = 200_000
#: A shingle is counted as frequent where this many texts of one batch hold it.
FREQUENT_IN_BATCH = 4
#: Most shared shingles that a prefix may be lengthened to require.
MOST_MATCHES = 8
#: Sets of one shingle compared in one block, and shared shingles counted before equal pairs are merged.
BLOCK_SETS, HELD_COUNTS = 1_000, 1_000_000
#: Bits of the sketch by which most pairs of sets that differ too much are told.
SKETCH_BITS = 512
#: Verifying a candidate costs about as much as reading this many prefix entries.
VERIFY_COST = 50
#: Characters of text whose shingles a worker holds at once: to count frequent ones, and otherwise.
COUNTED_CHARS, HELD_CHARS = 8_000_000, 2_000_000
#: Pairs whose sets, of some ten kilobytes each, a worker holds at once.
HELD_PAIRS = 200
#: Prefix entries compared, and shingles of doubtful sets counted, in one task.
TASK_ENTRIES, COUNTED_SHINGLES = 500_000, 2_000_000
#: Tasks that count shingles for each one that adds up the counts of a range of sets.
TASKS_PER_RANGE = 4


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit number for a set of shingles; texts with equal sets share it."""
    return int(mixed(np.array([shingles.sum(dtype=np.uint64)]) + np.uint64(len(shingles))).view(np.int64)[0])


def parts_of(batches: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start, end in slices(batch["text"], most):
            yield batch.iloc[start:end]


def row_hash() -> Column:
    return F.xxhash64("doc_id", "text").alias("row")


def profile(docs: DataFrame, width: int) -> DataFrame:
    """Two kinds of rows: ``doc_id, row, n, key`` of each document's set, and counts of frequent shingles.

    ``row`` is a hash of the document's id and text.

    The latter have ``of_set`` false, the shingle in ``key`` and in ``n`` how many different sets of
    a batch hold it.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in parts_of(batches, COUNTED_CHARS):
            sets = [word_shingles(text or "", width) for text in batch["text"]]
            keys = [set_key(s) if len(s) else None for s in sets]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "row": batch["row"], "n": [len(s) for s in sets],
                                "key": pd.array(keys, "Int64"), "of_set": True})
            sets = np.concatenate(list(dict(zip(keys, sets)).values()))
            sets.sort()
            ahead = FREQUENT_IN_BATCH - 1
            often = np.unique(sets[ahead:][sets[ahead:] == sets[:-ahead]])
            n = np.searchsorted(sets, often, "right") - np.searchsorted(sets, often)
            yield pd.DataFrame({"doc_id": None, "row": None, "n": n, "key": often.view(np.int64), "of_set": False})

    return stored(docs.select("doc_id", row_hash(), "text").mapInPandas(scan, "doc_id long, row long, n long, key long, of_set boolean"))


def prefix(shingles: np.ndarray, frequent: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The set's prefix in order of frequency, and how many of its shingles a partner must share.

    Two sets that overlap enough share at least m shingles of their first (size - least overlap + m),
    if both are sorted alike. Entries read grow with m, candidates fall: sharing m shingles happens at
    most (entries / m) times. The m of least estimated cost is taken.
    """
    n = len(shingles)
    overlap = -(-percent * n // 100)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        often = np.where(frequent[at] == shingles, counts[at], 0)
        order = np.argsort(often, kind="stable")
        entries = np.cumsum(often[order])
        matches = np.arange(1, min(MOST_MATCHES, overlap) + 1)
        read = entries[n - overlap + matches - 1]
        m = int(matches[np.argmin(read + VERIFY_COST * read / matches)])
        return shingles[order[:n - overlap + m]], m
    return shingles[:n - overlap + 1], 1


def shared_entries(docs: DataFrame, frequent: Broadcast, width: int, percent: int, tasks: int) -> DataFrame:
    """Prefix entries whose shingle stands in two or more different sets' prefixes.

    Returns ``shingle, key, n, matches, position`` (in the set's order) and the same of the shingle's
    ``leader``, the set with the least key. Entries travel as packed arrays, one per range of shingles.
    """
    fields, kinds = ["shingle", "key", "n", "matches", "position"], ["<i8", "<i8", "<i4", "<i1", "<i4"]

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in parts_of(batches, HELD_CHARS):
            parts, seen = [], set()
            for text in batch["text"]:
                shingles = word_shingles(text or "", width)
                if len(shingles) and (key := set_key(shingles)) not in seen:
                    seen.add(key)
                    first, m = prefix(shingles, *frequent.value, percent)
                    rest = np.tile(np.array([key, len(shingles), m]), (len(first), 1))
                    parts.append(np.column_stack([first.view(np.int64), rest, np.arange(1, len(first) + 1)]))
            if parts:
                entries = np.concatenate(parts)
                task = (entries[:, 0].view(np.uint64) % np.uint64(tasks)).astype(np.int64)
                order = np.argsort(task, kind="stable")
                entries = entries[order]
                yield pd.DataFrame([(t, *(np.ascontiguousarray(entries[a:b, i]).astype(kind).tobytes()
                                          for i, kind in enumerate(kinds)))
                                    for t, a, b in runs(task[order])],
                                   columns=["task", *fields])

    def match(table: pa.Table) -> pa.Table:
        shingle, key, n, matches, position = (
            np.frombuffer(b"".join(table[f].to_pylist()), kind) for f, kind in zip(fields, kinds))
        order = np.lexsort((key, shingle))
        same = (np.diff(shingle[order]) == 0) & (np.diff(key[order]) == 0)
        order = order[np.r_[True, ~same]]
        start = np.flatnonzero(np.r_[True, np.diff(shingle[order]) != 0])
        size = np.diff(np.r_[start, len(order)])
        leader = np.repeat(order[start], size)
        many = np.repeat(size > 1, size)
        order, leader = order[many], leader[many]
        return pa.table({"shingle": shingle[order], "key": key[order], "n": n[order],
                         "matches": matches[order].astype(np.int32), "position": position[order],
                         "leader": key[leader], "leader_n": n[leader],
                         "leader_matches": matches[leader].astype(np.int32), "leader_position": position[leader]})

    ranges = docs.select("text").mapInPandas(
        emit, "task int, " + ", ".join(f"{f} binary" for f in fields))
    return stored(ranges.groupBy("task").applyInArrow(
        match, "shingle long, key long, n int, matches int, position int, "
               "leader long, leader_n int, leader_matches int, leader_position int"))


def candidates(pairs: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``a, b`` that may overlap enough, by the prefix shingles they share.

    They must share as many as the shorter prefix asks for, and what is shared up to the last of them,
    with all that follows it in the shorter rest, must be enough for the similarity. Pairs may have been
    counted in parts: each row stands for ``shared`` shingles.
    """
    most = F.col("shared") + F.least(F.col("a_n") - F.col("a_last"), F.col("b_n") - F.col("b_last"))
    return (pairs.where(100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n"))
            .groupBy("a", "b", "a_n", "b_n")
            .agg(F.sum("shared").alias("shared"), F.first(F.least("a_matches", "b_matches")).alias("asked"),
                 F.max("a_position").alias("a_last"), F.max("b_position").alias("b_last"))
            .where((F.col("shared") >= F.col("asked"))
                   & ((100 + percent) * most >= percent * (F.col("a_n") + F.col("b_n"))))
            .select("a", "b"))


def merged_counts(pairs: list[np.ndarray]) -> np.ndarray:
    """Rows ``pair, shared, a_position, b_position`` with the counts of equal pairs added up."""
    pairs = np.concatenate(pairs, axis=1)
    pairs = pairs[:, np.argsort(pairs[0], kind="stable")]
    start = np.flatnonzero(np.r_[True, np.diff(pairs[0]) != 0][:pairs.shape[1]])
    if not len(start):
        return pairs
    return np.stack([pairs[0, start], np.add.reduceat(pairs[1], start), *(np.maximum.reduceat(x, start) for x in pairs[2:])])


def sketch(shingles: np.ndarray) -> bytes:
    """Whether an odd number of the shingles falls on each bit.

    Sketches differ in no more bits than the sets have shingles that are in only one of them.
    """
    return np.packbits(np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1).tobytes()


def crossing_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets of different components that share prefix shingles, for :func:`candidates`.

    ``entries`` hold a shingle with ``key, component, n, matches, position, outside`` and ``sketch`` of each set.
    The sets of a shingle are compared in blocks, within tasks of bounded size that pass on each pair once
    with the number of shingles it shares. A pair must reach the similarity with what it has outside, and
    its sketches must not differ in more bits than that similarity allows.
    """
    parts = F.ceil(F.col("size") / BLOCK_SETS).cast("int")
    sizes = stored(entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("size")))
    tasks = max(1, entries.count() // TASK_ENTRIES)
    dealt = (join_checked(entries, sizes, ["shingle"], "inner").withColumn("block", F.pmod("key", parts).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .withColumn("task", F.pmod(F.xxhash64("shingle", "low", "high"), F.lit(tasks))).drop("size", "other"))

    def count(task: pa.Table) -> pa.Table:
        task = task.sort_by([(c, "ascending") for c in ("shingle", "low", "high", "component", "key")])
        shingle, low, high, block, key, component, n, matches, position, outside = (task[c].to_numpy() for c in (
            "shingle", "low", "high", "block", "key", "component", "n", "matches", "position", "outside"))
        sketches = np.frombuffer(b"".join(task["sketch"].to_pylist()), np.uint64).reshape(len(key), -1)
        keys, first, number = np.unique(key, return_index=True, return_inverse=True)
        bounds = np.flatnonzero(np.r_[True, (np.diff(shingle) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0), True])
        found, held = [np.empty((4, 0), np.int64)], 0
        for start, end in zip(bounds[:-1], bounds[1:]):
            if component[start] == component[end - 1]:
                continue
            a, b = np.triu_indices(end - start, 1)
            a, b = a + start, b + start
            common, size = np.minimum(outside[a], outside[b]), n[a].astype(np.int64) + n[b]
            fits = (component[a] < component[b]) & ((100 + percent) * common >= percent * size)
            if low[start] != high[start]:
                fits &= block[a] != block[b]
            a, b, size = a[fits], b[fits], size[fits]
            differ = sum(np.bitwise_count(bits[a] ^ bits[b]).astype(np.int64) for bits in sketches.T)
            alike = (100 + percent) * differ <= (100 - percent) * size
            a, b = a[alike], b[alike]
            found.append(np.stack([number[a] * len(keys) + number[b], np.ones(len(a), np.int64), position[a], position[b]]))
            held += len(a)
            if held > HELD_COUNTS:
                found, held = [merged_counts(found)], 0
        pair, shared, a_position, b_position = merged_counts(found)
        a, b = pair // len(keys), pair % len(keys)
        return pa.table({"a": keys[a], "b": keys[b], "a_n": n[first[a]], "b_n": n[first[b]], "a_matches": matches[first[a]],
                         "b_matches": matches[first[b]], "a_position": a_position, "b_position": b_position, "shared": shared})

    return dealt.groupBy("task").applyInArrow(
        count, "a long, b long, a_n int, b_n int, a_matches int, b_matches int, a_position long, b_position long, shared long")


def texts_of(docs: DataFrame, sets: DataFrame, roles: DataFrame) -> DataFrame:
    """The text of the document that ``sets`` names for each role's key."""
    placed = stored(roles.join(sets, "key").select("doc_id", "key", "a", "part"))
    return join_checked(docs.select("doc_id", "text"), placed, ["doc_id"], "inner").select("key", "a", "part", "text")


def with_shingles(batches: Iterator[pd.DataFrame], width: int) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
    """Rows of :func:`texts_of` without their texts, and the shingles of each."""
    for batch in parts_of(batches, HELD_CHARS):
        made = {text: word_shingles(text or "", width) for text in set(batch["text"])}
        # A repeated id may stand for other texts as well.
        keys = {text: set_key(x) if len(x) else None for text, x in made.items()}
        right = [keys[text] == key for text, key in zip(batch["text"], batch["key"])]
        if any(right):
            yield batch.drop(columns="text")[right], [made[text] for text in batch["text"][right]]


def sets_of(docs: DataFrame, sets: DataFrame, width: int, roles: DataFrame, size: int) -> DataFrame:
    """The shingles of each role's set, as hashes of ``size`` bytes."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, shingles in with_shingles(batches, width):
            yield rows.assign(shingles=[packed(x, size) for x in shingles])

    return texts_of(docs, sets, roles).mapInPandas(build, ROLE)


def sketches_of(docs: DataFrame, sets: DataFrame, width: int, keys: DataFrame) -> DataFrame:
    """``key, sketch`` of the sets with these keys."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, shingles in with_shingles(batches, width):
            yield pd.DataFrame({"key": rows["key"], "sketch": [sketch(x) for x in shingles]})

    # Equal rows give the same sketch again.
    return texts_of(docs, sets, keys.select("key", F.lit(0).alias("a"), F.lit(0).alias("part"))).mapInPandas(
        build, "key long, sketch binary").groupBy("key").agg(F.first("sketch").alias("sketch"))


def shared_outside(texts: DataFrame, width: int, tasks: int) -> DataFrame:
    """``key, outside``: how many shingles of each set also stand in a set of another component.

    ``texts`` are those of :func:`texts_of`, with the component in ``a``. Four bytes of each shingle travel,
    beside its task; chance matches of these can only raise a count. A task gets the keys of only those sets
    that have shingles there, and returns its counts as packed arrays, one per range of keys.
    """
    fields = {"key": np.int64, "a": np.int64, "n": np.int32, "rest": np.uint32}
    counts = {"key": np.int64, "found": np.int32}
    ranges = -(-tasks // TASKS_PER_RANGE)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, sets in with_shingles(batches, width):
            shingles = np.concatenate(sets)
            task = (shingles % np.uint64(tasks)).astype(np.int64)
            order = np.argsort(task, kind="stable")
            own = np.repeat(np.arange(len(sets)), [len(x) for x in sets])[order]
            key, component = rows["key"].to_numpy(), rows["a"].to_numpy()
            rest = (shingles // np.uint64(tasks)).astype(np.uint32)[order]
            dealt = []
            for t, start, end in runs(task[order]):
                there, n = np.unique(own[start:end], return_counts=True)
                dealt.append((t, key[there].tobytes(), component[there].tobytes(), n.astype(np.int32).tobytes(),
                              rest[start:end].tobytes()))
            yield pd.DataFrame(dealt, columns=["task", *fields])

    def count(table: pa.Table) -> pa.Table:
        key, component, n, rest = (np.frombuffer(b"".join(table[f].to_pylist()), kind) for f, kind in fields.items())
        own = np.repeat(np.arange(len(key)), n)
        order = np.lexsort((component[own], rest))
        own, rest = own[order], rest[order]
        start = np.flatnonzero(np.r_[True, np.diff(rest) != 0][:len(rest)])
        size = np.diff(np.r_[start, len(rest)])
        several = component[own[start]] != component[own[start + size - 1]]
        found = np.bincount(own[np.repeat(several, size)], minlength=len(key)).astype(np.int32)
        some = np.flatnonzero(found)
        some = some[np.argsort(key[some] % ranges, kind="stable")]
        parts = [(r, key[some[a:b]].tobytes(), found[some[a:b]].tobytes()) for r, a, b in runs(key[some] % ranges)]
        return pa.table([pa.array([p[i] for p in parts], kind) for i, kind in enumerate((pa.int64(), pa.binary(), pa.binary()))],
                        names=["range", *counts])

    def total(table: pa.Table) -> pa.Table:
        key, found = (np.frombuffer(b"".join(table[f].to_pylist()), kind) for f, kind in counts.items())
        keys, at = np.unique(key, return_inverse=True)
        return pa.table({"key": keys, "outside": np.bincount(at, found, len(keys)).astype(np.int64)})

    dealt = texts.select("key", "a", "text").mapInPandas(deal, "task int, " + ", ".join(f"{f} binary" for f in fields))
    return (dealt.groupBy("task").applyInArrow(count, "range long, key binary, found binary")
            .groupBy("range").applyInArrow(total, "key long, outside long"))


def linked_rows(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, row, n, key, component`` per row of ``docs``, the last two null without shingles.

    Texts with equal sets are one node. Prefixes list a set's rarest shingles first; the shingles that
    many texts hold are known from counts over all documents. First every set is compared with the
    leader of each shingle it shares, which joins large groups without listing their pairs. Of sets that
    share a shingle but are in different components, those stay that could reach the similarity with all
    that they have in common with other components; only these are paired.
    """
    known = profile(docs, width)
    rows = known.where("of_set").select("doc_id", "row", "n", "key")
    often = (known.where("not of_set").groupBy("key").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "key").limit(FREQUENT).toPandas())
    order = np.argsort(often["key"].to_numpy(np.int64).view(np.uint64))
    frequent = docs.sparkSession.sparkContext.broadcast(
        (often["key"].to_numpy(np.int64).view(np.uint64)[order], often["n"].to_numpy(np.int64)[order]))
    sets = rows.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    total = rows.agg(F.sum("n")).first()[0] or 0
    tasks = max(1, total * (100 - percent) // 100 // TASK_ENTRIES)
    shared = shared_entries(docs, frequent, width, percent, int(tasks))

    sides = ["n", "matches", "position"]
    led = shared.where("key <> leader").select(
        F.col("leader").alias("a"), F.col("key").alias("b"),
        *[F.col(f"leader_{c}").alias(f"a_{c}") for c in sides], *[F.col(c).alias(f"b_{c}") for c in sides])
    exact = partial(verified, sets_of=partial(sets_of, docs, sets, width), percent=percent, task_pairs=HELD_PAIRS)
    links = exact(candidates(led.withColumn("shared", F.lit(1)), percent))

    joined = stored(components(links).withColumnRenamed("node", "key"))
    entries = join_checked(shared.select("shingle", "key", *sides), joined, ["key"], "left").withColumn(
        "component", F.coalesce("component", "key"))
    split = entries.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    unsettled = stored(entries.join(split.where("low < high").select("shingle"), "shingle"))
    doubtful = stored(unsettled.groupBy("key").agg(F.first("component").alias("a"), F.first("n").alias("n")))
    shingles = doubtful.agg(F.sum("n")).first()[0] or 0
    outside = shared_outside(texts_of(docs, sets, doubtful.select("key", "a", F.lit(0).alias("part"))), width,
                             max(1, shingles // COUNTED_SHINGLES))
    able = stored(doubtful.join(outside, "key").where(100 * F.col("outside") >= percent * F.col("n")).select("key", "outside"))
    left = stored(join_checked(unsettled, stored(able.join(sketches_of(docs, sets, width, able), "key")), ["key"], "inner"))
    likely = exact(candidates(crossing_pairs(left, percent), percent), size=2)
    more = exact(likely)

    found = components(links.union(more)).withColumnRenamed("node", "key")
    return rows.join(found, "key", "left").withColumn("component", F.coalesce("component", "key"))


def ngram_join(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents linked by shingle sets with a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id, n_shingles, component_id`` per row of ``docs``: the size of its set of
    ``width``-word shingles and the least ``doc_id`` reachable over links. The result is exact.

    A text of fewer words is one shingle. Null and blank texts have no shingles and are linked with
    nothing. Rows that repeat an id are separate documents with that id.
    """
    named = linked_rows(docs, width, percent)
    least = named.where("key is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return named.join(least, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))


def distinct_documents(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """One row of each group of :func:`ngram_join`, one with the least id, columns unchanged.

    Rows are told apart by id and text; of rows equal in both, one stays. Rows without shingles all stay.
    """
    rows = stored(linked_rows(docs, width, percent).where("key is not null").groupBy("component", "row").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n")))
    firsts = rows.groupBy("component").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    marked = stored(rows.join(firsts, "component").select("row", "n", (F.col("row") == F.col("first.row")).alias("stays"))
                    .where("n > 1 or not stays"))
    whole = docs.select(F.struct("*").alias("doc"), row_hash())
    kept = join_checked(whole, marked.select("row"), ["row"], "left_anti").select("doc")
    repeated = marked.where("stays").select("row")
    if not repeated.isEmpty():
        copies = first_copies(join_checked(whole, repeated, ["row"], "left_semi"), "row")
        kept = kept.unionAll(copies.where("is_first").select("doc"))
    return kept.select("doc.*")
