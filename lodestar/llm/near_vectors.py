"""Find embeddings of nearly the same direction by lattice hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.components import components
from lodestar.llm.tables import stored

#: Independent projections. With 6 tables and 2 probes a pair of cosine 0.95 is missed once in 1,000.
TABLES = 6
#: Neighbouring cells that each vector also visits, per table.
PROBES = 2
#: Length of a lattice unit in the projected space; shorter units mean smaller cells.
UNIT = 1.5
#: Records of one lattice cell that are compared in one task; larger cells are split.
CELL_ROWS = 4_000
#: Records handled by one task.
TASK_ROWS = 40_000


def minimal_vectors() -> np.ndarray:
    """The 240 shortest vectors of the E8 lattice, which lead from a cell to its neighbours."""
    unit = np.eye(8)
    whole = [s * unit[i] + t * unit[j] for i, j in combinations(range(8), 2) for s in (1, -1) for t in (1, -1)]
    half = [np.array(signs) / 2 for signs in product((1, -1), repeat=8) if np.prod(signs) > 0]
    return np.array(whole + half)


def nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest integer points with even coordinate sums."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    error = x[odd] - near[odd]
    worst = np.abs(error).argmax(axis=1)
    near[odd, worst] += np.where(error[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def lattice_point(x: np.ndarray) -> np.ndarray:
    """The nearest point of the E8 lattice: even integer points, or those shifted by one half."""
    whole, half = nearest_even(x), nearest_even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length 1 in double precision."""
    vectors = np.stack(vectors).astype(np.float64)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def cells(vectors: np.ndarray, tables: int, probes: int, unit: float, seed: int) -> np.ndarray:
    """Numbers of each vector's own cell and ``probes`` nearest neighbouring cells in every table."""
    random = np.random.default_rng([seed, vectors.shape[1]])
    weights = random.integers(1, 2 ** 62, (tables, 8), dtype=np.int64) | 1
    steps = minimal_vectors()
    found = np.empty((len(vectors), tables, 1 + probes), np.int64)
    for t in range(tables):
        x = vectors @ (random.standard_normal((vectors.shape[1], 8)) / unit)
        own = lattice_point(x)
        towards = np.argsort(-((x - own) @ steps.T), axis=1)[:, :probes]
        points = np.concatenate([own[:, None], own[:, None] + steps[towards]], axis=1)
        # Weights differ with the length of the vectors, but the cell around zero needs its own number too.
        found[:, t] = ((2 * points).astype(np.int64) * weights[t]).sum(axis=2) + t + tables * vectors.shape[1]
    return found


def linked_in_cell(x: np.ndarray, own: np.ndarray, places: np.ndarray, table: int, part: np.ndarray,
                   threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of one cell's records at or above the threshold that no earlier table has found.

    ``own`` marks residents; two visitors are left to other cells. ``places`` are the records'
    cells by table. Of a cell that was split, only pairs across two different parts count, or all
    pairs of one.
    """
    across = part.max() != part.min()
    for start in range(0, len(x), 512):
        a, b = np.nonzero(x[start:start + 512] @ x.T >= threshold)
        a += start
        fits = (a < b) & (own[a] | own[b]) & ((part[a] != part[b]) | (not across))
        a, b = a[fits], b[fits]
        home_a, home_b = places[a, :, 0], places[b, :, 0]
        meets = ((places[a] == home_b[:, :, None]).any(axis=2) | (places[b] == home_a[:, :, None]).any(axis=2))
        new = ~meets[:, :table].any(axis=1)
        # Two vectors that visit each other's cell meet in both; the cell with the smaller number counts.
        twice = ((places[a, table] == home_b[:, table, None]).any(axis=1)
                 & (places[b, table] == home_a[:, table, None]).any(axis=1) & (home_a[:, table] != home_b[:, table]))
        here = np.where(own[a], home_a[:, table], home_b[:, table])
        new &= ~twice | (here == np.minimum(home_a[:, table], home_b[:, table]))
        yield a[new], b[new]


def near_vectors(vectors: DataFrame, threshold: float = 0.95, tables: int = TABLES, probes: int = PROBES,
                 unit: float = UNIT, seed: int = 11) -> DataFrame:
    """Links and components of vectors with a cosine of ``threshold`` or more.

    Takes ``vec_id, embedding`` and returns, per row, ``vec_id, n_links`` (other rows linked to it),
    ``component_id`` (the least ``vec_id`` reachable) and ``kept`` (whether that is its own).

    Equal vectors are compared once. Each distinct vector is projected at random to 8 dimensions in
    several tables and filed under its E8 lattice cell and the nearest neighbouring ones; vectors that
    meet in a cell are compared in double precision. Every pair is counted in the first table in which
    it meets, so links need no list of pairs. Cells with many vectors are split into blocks.

    Vectors that are null, zero, or hold a null or non-finite component link with nothing, nor do
    vectors of different lengths. Rows that repeat an id are separate vectors.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    rows = rows.withColumn("vector", F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding")))
    distinct = rows.where("vector is not null").groupBy("vector").agg(
        F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least"))

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["embedding"].str.len()):
                places = cells(unit_rows(same["embedding"]), tables, probes, unit, seed)
                flat = list(places.reshape(len(same), -1))
                for t, k in product(range(tables), range(1 + probes)):
                    yield same[["vector", "copies", "embedding"]].assign(
                        places=flat, lattice_table=t, own=k == 0, cell=places[:, t, k])

    record = (f"vector long, copies long, embedding {dict(vectors.dtypes)['embedding']}, places array<long>, lattice_table int, "
              "own boolean, cell long")
    nodes = stored(distinct)
    filed = nodes.select("vector", "copies", "embedding").mapInPandas(file, record)
    by_cell = filed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
    sizes = stored(by_cell.where("n > 1"))
    n_records = nodes.count() * tables * (1 + probes)
    parts = F.ceil(F.col("n") / CELL_ROWS).cast("int")
    # A split cell's parts meet two at a time; a cell that is whole has the one pair (0, 0).
    dealt = (filed.join(sizes, "cell")
             .withColumn("part", F.pmod(F.col("vector"), parts).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
             .withColumn("task", F.pmod(F.xxhash64("cell", "low", "high"),
                                        F.lit(max(1, -(-n_records // TASK_ROWS)))).cast("int")))

    def compare(task: pd.DataFrame) -> pd.DataFrame:
        task = task.sort_values(["cell", "low", "high", "vector"], ignore_index=True)
        key = task[["cell", "low", "high"]].to_numpy()
        bounds = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(axis=1), True])
        vector, copies = task["vector"].to_numpy(), task["copies"].to_numpy()
        links, low = np.zeros(len(task), np.int64), vector.copy()
        for start, end in zip(bounds[:-1], bounds[1:]):
            own = task["own"].to_numpy()[start:end]
            low_part, high_part = key[start, 1:]
            if end - start < 2 or not own.any():
                continue
            x = unit_rows(task["embedding"].iloc[start:end])
            places = np.stack(task["places"].iloc[start:end]).reshape(end - start, tables, 1 + probes)
            part = task["part"].to_numpy()[start:end]
            if low_part != high_part and part.min() == part.max():
                continue
            forest = []
            for a, b in linked_in_cell(x, own, places, task["lattice_table"][start], part, threshold):
                np.add.at(links, start + a, copies[start + b])
                np.add.at(links, start + b, copies[start + a])
                labels = np.arange(end - start)
                join_labels(labels, a, b)
                forest.append(np.flatnonzero(labels != np.arange(end - start)))
                forest.append(labels[forest[-1]])
            join_labels(low[start:end], np.concatenate(forest[::2]), np.concatenate(forest[1::2]))
        found = links > 0
        return pd.DataFrame({"vector": vector[found], "links": links[found], "low": low[found]})

    columns = ["vector", "copies", "embedding", "places", "lattice_table", "own", "cell", "part", "low", "high"]
    linked = stored(dealt.select(*columns, "task").groupBy("task").applyInPandas(
        compare, "vector long, links long, low long"))
    grouped = components(linked.select(F.col("vector").alias("a"), F.col("low").alias("b")))
    named = (nodes.select("vector", "copies", "least")
             .join(linked.groupBy("vector").agg(F.sum("links").alias("links")), "vector", "left")
             .join(grouped.withColumnRenamed("node", "vector"), "vector", "left")
             .withColumn("component", F.coalesce("component", "vector")))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    labelled = named.join(least, "component").select("vector", "copies", "links", "component_id")
    return (rows.select("vec_id", "vector").join(labelled, "vector", "left")
            .select("vec_id", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all records connected by the links ``a, b`` the least of their labels, in place."""
    while True:
        least = np.minimum(labels[a], labels[b])
        if (labels[a] == least).all() and (labels[b] == least).all():
            return
        np.minimum.at(labels, a, least)
        np.minimum.at(labels, b, least)
