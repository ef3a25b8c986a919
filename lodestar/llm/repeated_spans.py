"""Cut byte strings of a fixed length that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.shingles import MULTIPLIER, mixed, powers

#: Cuts lie where a hash of ``GRAM`` bytes is the least within ``REACH`` positions on either side.
GRAM, REACH = 16, 24
#: Documents of one group, and ranges of hashes that are counted apart, per this many documents.
GROUP_DOCS, RANGE_DOCS = 2_000, 10_000

INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 2 ** 64))
VALUES = np.random.default_rng(3).integers(1, 2 ** 63, 256, dtype=np.uint64)


class Document:
    """Hashes of any substring of one text, and what they tell about its windows of ``length`` bytes.

    The text is cut at places that depend on nearby bytes only, so copies of a passage are cut alike.
    For each segment two strings matter: the segment itself, and the shortest run of segments that
    holds every window starting in it. If the run occurs elsewhere, all those windows do. If the
    segment occurs nowhere else, no window that contains it and its surroundings does. Other windows are compared one by one.
    """

    def __init__(self, raw: bytes, length: int):
        self.n, self.length = len(raw), length
        self.sums = np.r_[np.uint64(0), np.cumsum(VALUES[np.frombuffer(raw, np.uint8)] * powers(self.n))]
        self.back = np.r_[np.uint64(1), powers(self.n, INVERSE)]
        self.cuts = np.unique(np.r_[0, self.least_places(), self.n])
        self.starts, self.ends = self.cuts[:-1], np.minimum(self.cuts[1:] + GRAM, self.n)
        reach = np.searchsorted(self.ends, np.minimum(self.cuts[1:] - 1 + length, self.n))
        self.run_ends = self.ends[np.minimum(reach, len(self.ends) - 1)]

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the substrings from ``start`` to before ``end``."""
        return mixed((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))

    def least_places(self) -> np.ndarray:
        at = np.arange(max(0, self.n - GRAM + 1))
        if not len(at):
            return at
        grams = self.hashes(at, at + GRAM) >> np.uint64(32)
        least = np.pad(grams.astype(np.uint32), REACH, constant_values=2 ** 32 - 1)
        width = 1
        while width < 2 * REACH + 1:
            step = min(width, 2 * REACH + 1 - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        return np.flatnonzero(grams == least)

    def segments(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)

    def runs(self) -> np.ndarray:
        # Segments, runs and windows are told apart, as one string may be all three.
        return mixed(self.hashes(self.starts, self.run_ends) + np.uint64(1))

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """For each window, its first whole segment, and whether it has one.

        Only segments count that lie in the window together with the bytes that decide their cuts, so
        that every copy of the window has the same ones.
        """
        at = np.arange(self.n - self.length + 1)
        first = np.searchsorted(self.cuts - REACH, at)
        ends = np.r_[self.cuts[1:] + REACH + GRAM, self.n + self.length, self.n + self.length]
        return first, ends[first] <= at + self.length

    def windows(self, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which window starts surely repeat, and which are still open, given repeated hashes."""
        count = self.n - self.length + 1
        segment = np.searchsorted(self.cuts, np.arange(count), "right") - 1
        repeats = contained(self.runs(), known)[segment]
        unique = np.flatnonzero(~contained(self.segments(), known))
        # A window is open unless a unique segment lies in it together with what decides its cuts.
        following = np.searchsorted(self.cuts[unique] - REACH, np.arange(count))
        ends = np.r_[self.cuts[unique + 1] + REACH + GRAM, self.n + self.length + 1][following]
        return repeats, ~repeats & (ends > np.arange(count) + self.length)

    def window_hashes(self, start: np.ndarray) -> np.ndarray:
        return mixed(self.hashes(start, start + self.length) + np.uint64(2))


def contained(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def to_bytes(ordered: np.ndarray) -> bytes:
    """Ascending hashes as their differences, the bytes of equal weight side by side.

    The leading bytes of the differences are nearly all zero, so that the compression of shuffled data
    removes them.
    """
    return np.diff(ordered, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def from_bytes(raw: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view("<u8").ravel(), dtype=np.uint64)


def by_range(group: int, hashes: Iterable[np.ndarray], ranges: int) -> pd.DataFrame:
    """The hashes by the range that counts them. More than two of a kind in a group count as two."""
    found, n = np.unique(np.concatenate([np.empty(0, np.uint64), *hashes]), return_counts=True)
    found = np.repeat(found, np.minimum(n, 2))
    bounds = np.searchsorted(found, [np.uint64(i * 2 ** 64 // ranges) for i in range(ranges)])
    pieces = np.split(found, bounds[1:])
    return pd.DataFrame([(group, i, to_bytes(x)) for i, x in enumerate(pieces) if len(x)],
                        columns=["group", "range", "hashes"])


def repeated(ranges: pd.DataFrame) -> pd.DataFrame:
    """The hashes of a range that occur twice or more, for each group that has them."""
    parts = [from_bytes(x) for x in ranges["hashes"]]
    every = np.sort(np.concatenate(parts))
    twice = np.unique(every[1:][every[1:] == every[:-1]])
    return pd.DataFrame({"group": ranges["group"],
                         "hashes": [to_bytes(np.unique(x[contained(x, twice)])) for x in parts]})


def requested(ranges: pd.DataFrame) -> pd.DataFrame:
    """The hashes of a range that some group looks for, for each group that holds them."""
    parts = [(group, from_bytes(x)) for group, x in zip(ranges["group"], ranges["hashes"])]
    wanted = np.unique(np.concatenate([np.empty(0, np.uint64), *(x for group, x in parts if group < 0)]))
    found = [(group, to_bytes(x[contained(x, wanted)])) for group, x in parts if group >= 0]
    return pd.DataFrame(found, columns=["group", "hashes"])


def known_hashes(answers: pd.DataFrame) -> np.ndarray:
    return np.sort(np.concatenate([np.empty(0, np.uint64), *map(from_bytes, answers["hashes"])]))


def cut_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Returns ``doc_id, n_bytes, starts, ends, kept``: the removed runs of the text's UTF-8 bytes and
    what is left of them (binary, as a cut may split a character). Strings are judged on the input,
    may overlap and never cross documents. The result is exact but for collisions of 64-bit hashes.

    A null text counts as empty. Repeated rows and ids are separate documents, so equal rows of
    ``length`` bytes or more lose everything.
    """
    n = docs.count()
    groups, ranges = max(1, -(-n // GROUP_DOCS)), max(1, -(-n // RANGE_DOCS))
    text = F.coalesce("text", F.lit(""))
    # The same rows are read three times; as their exchange is the same, Spark shuffles them once.
    rows = docs.select("doc_id", text.cast("binary").alias("raw"),
                       F.pmod(F.xxhash64("doc_id", text), F.lit(groups)).cast("int").alias("group")).groupBy("group")
    hashes = "group int, range int, hashes binary"

    def long_enough(part: pd.DataFrame) -> Iterable[Document]:
        return (Document(raw, length) for raw in part["raw"] if len(raw) >= length)

    def strings(part: pd.DataFrame) -> pd.DataFrame:
        return by_range(part["group"].iloc[0], (h for d in long_enough(part) for h in (d.segments(), d.runs())), ranges)

    def anchors(part: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        known, held, wanted = known_hashes(answers), [], []
        for document in long_enough(part):
            segments = document.segments()
            held.append(np.unique(segments[contained(segments, known)]))
            first, has = document.anchors()
            wanted.append(segments[np.unique(first[has & document.windows(known)[1]])])
        group = part["group"].iloc[0] if len(part) else 0
        # What a group looks for goes under a negative number.
        return pd.concat([by_range(group, held, ranges), by_range(-1 - group, wanted, ranges)])

    def doubtful(part: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        known, wanted = (known_hashes(answers[answers["step"] == i]) for i in (1, 2))
        hashes = []
        for document in long_enough(part):
            repeats, unsure = document.windows(known)
            first, has = document.anchors()
            asked = np.r_[contained(document.segments(), wanted), False, False][first]
            hashes.append(document.window_hashes(np.flatnonzero(unsure | (repeats & (asked | ~has)))))
        return by_range(part["group"].iloc[0] if len(part) else 0, hashes, ranges)

    def cut(part: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        first, second = (known_hashes(answers[answers["step"] == i]) for i in (1, 2))
        found = []
        for doc_id, raw in zip(part["doc_id"], part["raw"]):
            edges = np.zeros(len(raw) + 1, np.int64)
            if len(raw) >= length:
                document = Document(raw, length)
                repeats, unsure = document.windows(first)
                at = np.flatnonzero(unsure)
                repeats[at] = contained(document.window_hashes(at), second)
                edges[:len(repeats)] += repeats
                edges[length:length + len(repeats)] -= repeats
            removed = np.cumsum(edges)[:-1] > 0
            steps = np.flatnonzero(np.diff(np.r_[False, removed, False]))
            found.append((doc_id, len(raw), steps[::2], steps[1::2],
                          np.frombuffer(raw, np.uint8)[~removed].tobytes()))
        return pd.DataFrame(found, columns=["doc_id", "n_bytes", "starts", "ends", "kept"])

    answer = "group int, hashes binary"
    first = rows.applyInPandas(strings, hashes).groupBy("range").applyInPandas(repeated, answer)
    # An open window may equal one that surely repeats; those with the same first segment are hashed too.
    wanted = rows.cogroup(first.groupBy("group")).applyInPandas(anchors, hashes).groupBy(
        "range").applyInPandas(requested, answer)
    known = first.withColumn("step", F.lit(1))
    second = rows.cogroup(known.union(wanted.withColumn("step", F.lit(2))).groupBy("group")).applyInPandas(
        doubtful, hashes).groupBy("range").applyInPandas(repeated, answer)
    answers = known.union(second.withColumn("step", F.lit(2)))
    return rows.cogroup(answers.groupBy("group")).applyInPandas(
        cut, "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept binary")
