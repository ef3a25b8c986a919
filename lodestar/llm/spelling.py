"""Group spelling variants: words one edit apart, found in a trie of letter counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.tables import join_checked, stored

#: A word is a maximal run of Latin letters.
LETTERS = "A-Za-zÀ-ÿ"
#: Letters are dealt to this many groups by code point. A level of the trie counts the letters of one group.
GROUPS = 16
#: Words of one subtree that a task searches; larger subtrees are split at the next level.
TASK_WORDS = 20_000
#: Most split nodes that are broadcast; larger vocabularies get larger subtrees instead.
SPLIT_NODES = 20_000
#: A node with at most this many words is searched as one leaf.
LEAF_WORDS = 48
#: Letters at each end of a word. An edit leaves one of the two ends as it is, if the word is twice as long.
END = 3


def word_counts(docs: DataFrame, shortest: int, fewest: int) -> DataFrame:
    """``word, n`` for words of at least ``shortest`` letters that occur ``fewest`` times or more; A-Z lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{shortest},}})"), F.lit(1))
    return (docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .select(F.translate("word", upper, upper.lower()).alias("word"), "n")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest))


def letter_counts(words: pa.Array) -> np.ndarray:
    """How many letters of each group every word has, one byte each; 255 stands for more as well."""
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    lengths = pa.compute.utf8_length(words).to_numpy().astype(np.int64)
    word = np.repeat(np.arange(len(words)), lengths)
    counts = np.bincount(word * GROUPS + points % GROUPS, minlength=len(words) * GROUPS)
    return np.minimum(counts, 255).astype(np.uint8).reshape(-1, GROUPS)


def with_counts(words: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                counts = pa.array([row.tobytes() for row in letter_counts(batch["word"])], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns, counts], ["word", "n", "counts"])

    return words.mapInArrow(count, "word string, n long, counts binary")


def split_nodes(words: DataFrame) -> set[bytes]:
    """The trie's nodes (as prefixes of counts) with more words than a task takes.

    There are at most GROUPS * words / limit of them, and the limit rises with the vocabulary.
    """
    vectors = stored(words.groupBy("counts").agg(F.count(F.lit(1)).alias("n")))
    total = vectors.agg(F.sum("n")).first()[0] or 0
    limit = max(TASK_WORDS, GROUPS * total // SPLIT_NODES)
    prefix = F.expr(f"explode(transform(sequence(0, {GROUPS - 1}), i -> substring(counts, 1, i)))").alias("node")
    large = vectors.select(prefix, "n").groupBy("node").agg(F.sum("n").alias("n")).where(F.col("n") > limit)
    return {bytes(r.node) for r in large.select("node").collect()}


def subtrees(counts: bytes, split: set[bytes]) -> Iterator[tuple[bytes, bool]]:
    """The subtrees that a word searches, each with whether the word itself lies there.

    Depth first from the root, one letter more and one less than the word has are allowed in all.
    """
    stack = [(b"", 1, 1)]
    while stack:
        node, surplus, deficit = stack.pop()
        if node not in split:
            yield node, surplus == 1 and deficit == 1 and counts.startswith(node)
            continue
        own = counts[len(node)]
        stack.append((node + bytes([own]), surplus, deficit))
        if surplus and own < 255:
            stack.append((node + bytes([own + 1]), 0, deficit))
        if deficit and own:
            stack.append((node + bytes([own - 1]), surplus, 0))


def ends(words: list[str]) -> np.ndarray:
    """Numbers for the first and the last letters of every word."""
    found = "".join(w[:END].ljust(END, "\0") + w[-END:].rjust(END, "\0") for w in words)
    points = np.frombuffer(found.encode("utf-32-le"), np.uint32).astype(np.int64).reshape(-1, 2, END)
    return (points * (1 << 21) ** np.arange(END)).sum(axis=2)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    low, high = 0, len(a)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return a[low + len(a) + 1 - len(b):] == b[low + 1:]


def search(counts: np.ndarray, resident: np.ndarray, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs ``searching, resident`` of places whose words may be one edit apart, from one subtree.

    ``counts`` are sorted, so that a node of the trie is a range of the residents. Depth first, every
    node is visited by all the words that still have the budget for it. At the leaves, a pair must agree in
    its first or last letters.
    """
    end = ends(words)
    places = np.flatnonzero(resident)
    ordered = counts[places]
    signed = counts.astype(np.int16)
    everyone = np.arange(len(counts))
    stack = [(0, 0, len(places), everyone, np.ones(len(counts), bool), np.ones(len(counts), bool))]
    while stack:
        level, start, stop, visitors, surplus, deficit = stack.pop()
        if not len(visitors) or start == stop:
            continue
        if stop - start <= LEAF_WORDS or level == GROUPS:
            for first in range(start, stop, LEAF_WORDS):
                leaf = places[first:min(stop, first + LEAF_WORDS)]
                a, b = np.nonzero((end[visitors, None] == end[leaf]).any(axis=2))
                a, b, more, less = visitors[a], leaf[b], surplus[a], deficit[a]
                if level < GROUPS:
                    step = signed[b, level:] - signed[a, level:]
                    fits = (np.maximum(step, 0).sum(axis=1) <= more) & (np.maximum(-step, 0).sum(axis=1) <= less)
                    a, b = a[fits], b[fits]
                yield a, b
            continue
        column = ordered[start:stop, level]
        bounds = start + np.r_[0, np.flatnonzero(np.diff(column)) + 1, stop - start]
        own = signed[visitors, level]
        for low, high in zip(bounds[:-1], bounds[1:]):
            step = int(ordered[low, level]) - own
            fits = (step == 0) | ((step == 1) & surplus) | ((step == -1) & deficit)
            stack.append((level + 1, low, high, visitors[fits], (surplus & (step != 1))[fits], (deficit & (step != -1))[fits]))


def near_words(words: DataFrame) -> DataFrame:
    """``word, other, n`` for all words one edit apart, both ways round; ``n`` counts ``other``.

    The trie is cut into subtrees of bounded size. Every word goes to each subtree that its search enters.
    """
    vectors = stored(with_counts(words))
    nodes = vectors.sparkSession.sparkContext.broadcast(split_nodes(vectors))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch["counts"].to_pylist()
            reached = {c: [*subtrees(c, nodes.value)] for c in set(counts)}
            found = [(i, node, own) for i, c in enumerate(counts) for node, own in reached[c]]
            at, node, own = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(node, pa.binary()), pa.array(own, pa.bool_()), *batch.take(pa.array(at, pa.int64())).columns],
                ["node", "resident", *batch.schema.names])

    def match(subtree: pa.Table) -> pa.Table:
        subtree = subtree.sort_by([("counts", "ascending"), ("word", "ascending")])
        counts = np.frombuffer(b"".join(subtree["counts"].to_pylist()), np.uint8).reshape(-1, GROUPS)
        names = subtree["word"].to_pylist()
        pairs = [(i, j) for a, b in search(counts, subtree["resident"].to_numpy(), names)
                 for i, j in zip(a.tolist(), b.tolist()) if one_edit_apart(names[i], names[j])]
        word, other = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.table([subtree["word"].take(word), subtree["word"].take(other), subtree["n"].take(other)],
                        ["word", "other", "n"])

    visits = vectors.mapInArrow(visit, "node binary, resident boolean, word string, n long, counts binary")
    return visits.groupBy("node").applyInArrow(match, "word string, other string, n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for every row ``word, form``: where following the forms ends.

    Each round doubles how far every word has looked ahead, until none moves any more.
    """
    ahead = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(join_checked(ahead, stored(further), ["root"], "left"))
        if moved.where("next is not null").isEmpty():
            return ahead
        ahead = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, shortest: int = 7, fewest: int = 2, times: int = 10) -> DataFrame:
    """Frequent words with the more common word that each is probably a misspelling of.

    Takes ``text`` and returns one row per word of at least ``shortest`` letters (6 or more) and ``fewest``
    occurrences: ``word, form, root, n`` (occurrences), ``n_near`` (such words one edit apart), ``form_n``.
    The ``form`` is the most frequent of these, in code-point order on ties, if it occurs at least
    ``times`` as often as the word; else it is null. The ``root`` is where following the forms ends.

    The search is exact: words are arranged in a trie by how many letters of each group they have, which an
    edit raises by one at most and lowers by one at most. Null and empty texts have no words.
    """
    if shortest < 2 * END:
        raise ValueError(f"words need at least {2 * END} letters")
    words = stored(word_counts(docs, shortest, fewest))
    best = F.min(F.struct((-F.col("n")).alias("n"), "other"))
    near = stored(near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best")))
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.n") >= times * F.col("n"), F.struct(F.col("best.other").alias("form"), (-F.col("best.n")).alias("n")))
        .alias("best"))
    found = stored(found.select("word", "best.form", "n", "n_near", F.col("best.n").alias("form_n")))
    roots = last_forms(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
