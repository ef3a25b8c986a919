"""Find the highest inner products between integer vectors: an exact Voronoi k-nearest-neighbour join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.tables import stored

#: Most pivots. Their mutual products are broadcast, one row for each pair of them.
PIVOTS = 256
#: Queries for each pivot, as long as there are fewer than PIVOTS of them.
PIVOT_QUERIES = 64
#: Queries and other vectors that one task compares.
TASK_QUERIES, TASK_ROWS = 4_000, 10_000
#: Products held in memory at once.
HELD_PRODUCTS = 2_000_000

ROW = "row long, vec_id long, is_query boolean, vector array<int>"


def scaled(embedding: Column, factor: float) -> Column:
    """``floor(factor * x)`` of every component; null where the vector is null or a component isn't finite.

    Vectors longer than 2**31 after scaling are null as well, as their products need not fit a long.
    """
    values = F.transform(embedding, lambda x: F.floor(x.cast("double") * factor).cast("double"))
    finite = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    squares = F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x)
    return F.when(finite & (squares < 2.0 ** 62), F.transform(values, lambda x: x.try_cast("int")))


def matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def lengths_of(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1))


def choose_pivots(rows: DataFrame, pivots: int) -> dict[int, np.ndarray]:
    """Some of the queries, at random but the same in every run; at least one for each vector length."""
    queries = rows.where("is_query").select("vector", F.size("vector").alias("size"), F.xxhash64("vector", "row").alias("at"))
    counts = queries.groupBy("size").count().toPandas()
    order = Window.partitionBy("size").orderBy("at")
    share = min(1 / PIVOT_QUERIES, pivots / max(1, counts["count"].sum()))
    quota = {int(size): max(1, int(n * share)) for size, n in counts.itertuples(index=False)}
    found = (queries.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= max(quota.values(), default=1))
             .select("size", "rank", "vector").toPandas())
    return {size: np.stack(found[(found["size"] == size) & (found["rank"] <= n)]["vector"]).astype(np.float64)
            for size, n in quota.items()}


def in_cells(rows: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """``rows`` with the ``cell`` of their nearest pivot, how far ``away`` that is, and their ``length``.

    Cells are numbered through all vector lengths. Rows of a length without queries are left out.
    """
    first = dict(zip(pivots, np.cumsum([0, *map(len, pivots.values())])))
    shared = rows.sparkSession.sparkContext.broadcast(pivots)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.list_value_length(batch["vector"]).to_numpy()
            for size in np.unique(sizes).tolist():
                if size not in shared.value:
                    continue
                some = batch.filter(pa.array(sizes == size))
                x, centers = matrix(some["vector"]).astype(np.float64), shared.value[size]
                length = lengths_of(x)
                cell = ((centers ** 2).sum(axis=1) - 2 * (x @ centers.T)).argmin(axis=1)
                columns = [*some.columns, pa.array(cell + first[size], pa.int32()), pa.array(lengths_of(x - centers[cell])),
                           pa.array(length)]
                yield pa.RecordBatch.from_arrays(columns, [*some.schema.names, "cell", "away", "length"])

    return rows.mapInArrow(place, f"{ROW}, cell int, away double, length double")


def needed(cells: pd.DataFrame, nearest: pd.DataFrame, pivots: dict[int, np.ndarray], k: int) -> pd.DataFrame:
    """Which rows of each cell each group of queries needs, from summaries of the cells alone.

    Groups are neighbouring cells with about TASK_QUERIES queries. For a query q near pivot p and a
    vector x near pivot o, their product lies within ``|p| * |x - o| + |q - p| * |x|`` of ``p . o``. The rows
    nearest to each pivot (``nearest``) so give k + 1 products that every query of a cell reaches; a vector
    is needed where its own bound is no lower. A row of the result holds, for a group and a data cell,
    those bounds as ``margin + length * away + reach * |x| >= 0``.
    """
    found, start, group = [], 0, 0
    cells = cells.set_index("cell")
    for centers in pivots.values():
        own = np.arange(start, start + len(centers))
        start += len(centers)
        here = cells.reindex(own).fillna(0)
        base, length, reach = centers @ centers.T, lengths_of(centers), here["reach"].to_numpy()
        longest, radius, rows = (here[c].to_numpy() for c in ("longest", "radius", "n"))
        known = nearest[nearest["cell"].isin(own)]
        at = known["cell"].to_numpy() - own[0]
        sure = (base[:, at] - length[:, None] * known["away"].to_numpy() - reach[:, None] * known["length"].to_numpy())
        least = np.sort(sure, axis=1)[:, -(k + 1)] if len(known) > k else np.full(len(own), -np.inf)
        slack = 1 + 1e-9 * (length + reach) * max(longest.max(), length.max())
        margin = np.nan_to_num(base - (least - slack)[:, None], posinf=1e300)
        needs = (margin + length[:, None] * radius + reach[:, None] * longest >= 0) & (rows > 0)
        # A walk from each pivot to the nearest one left puts neighbours next to each other.
        left, at, members, queries = set(range(len(own))), 0, [], 0
        while left:
            at = min(left, key=lambda i: (base[i, i] - 2 * base[i, at], i))
            left.remove(at)
            if here["queries"].iloc[at]:
                members.append(at)
                queries += here["queries"].iloc[at]
            if members and (queries >= TASK_QUERIES or not left):
                wanted = np.flatnonzero(needs[members].any(axis=0))
                parts = -(-int(rows[wanted].sum()) // TASK_ROWS)
                for j in wanted:
                    found.append((own[j], group, -(-int(queries) // TASK_QUERIES), parts, own[members].tolist(),
                                  [tuple(map(float, (margin[i, j], length[i], reach[i]))) for i in members if needs[i, j]]))
                members, queries, group = [], 0, group + 1
    return pd.DataFrame(found, columns=["cell", "task", "blocks", "parts", "members", "needs"])


def products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact inner products: by floating point where no sum can exceed 2**53."""
    small = lengths_of(x).max() * lengths_of(y).max() < 2 ** 52
    kind = np.float64 if small else np.int64
    return (x.astype(kind) @ y.astype(kind).T).astype(np.int64)


def best_of_task(task: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows for each query among the other rows of the task."""
    task = task.sort_by([("vec_id", "ascending"), ("row", "ascending")])
    asks = task["asks"].to_numpy()
    queries, rows = task.filter(pa.array(asks)), task.filter(pa.array(~asks))
    found = []
    if len(queries) and len(rows):
        x, y = matrix(queries["vector"]), matrix(rows["vector"])
        asking, offered = queries["row"].to_numpy(), rows["row"].to_numpy()
        step = max(1, HELD_PRODUCTS // len(y))
        for start in range(0, len(x), step):
            for i, scores in enumerate(products(x[start:start + step], y), start):
                scores[offered == asking[i]] = np.iinfo(np.int64).min
                if len(scores) > k:
                    limit = np.partition(scores, -k)[-k]
                    above = np.flatnonzero(scores > limit)
                    best = np.r_[above, np.flatnonzero(scores == limit)[:k - len(above)]]
                else:
                    best = np.arange(len(scores))
                best = best[offered[best] != asking[i]]
                found.append((np.full(len(best), i), best, scores[best]))
    i, j, score = (np.concatenate(c) for c in zip(*found)) if found else [np.empty(0, np.int64)] * 3
    ids = [queries["row"].take(i), queries["vec_id"].take(i), rows["row"].take(j), rows["vec_id"].take(j)]
    return pa.table([*ids, pa.array(score)], ["query", "query_id", "row", "vec_id", "score"])


def best_matches(vectors: DataFrame, k: int = 20, pivots: int = PIVOTS) -> DataFrame:
    """For every query the ``k`` other rows with the highest inner products; ties go to the smaller id.

    Takes ``vec_id, vector (array<int>), is_query`` and returns ``query_id, rank`` (from 1), ``vec_id, score``.

    Queries and data are grouped by their nearest pivot. Summaries of these cells (sizes, radii, the rows
    nearest to each pivot) bound the products between a group's queries and a cell's rows; only rows that
    may be among a query's best are copied to its group. Large groups are split into blocks of queries
    and parts of data, and the best of all parts are ranked at the end, so the result is exact and no task
    holds a whole group. Without clusters in the data the bounds exclude nothing, and every block of
    queries meets every row once.

    Null and empty vectors take no part, in either role. Vectors of different lengths have no product. Rows that
    repeat an id are separate rows. A query with fewer than ``k`` partners returns all; none gives no row.
    """
    usable = vectors.where("size(vector) > 0").select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"),
        F.coalesce("is_query", F.lit(False)).alias("is_query"), "vector")
    rows = stored(usable)
    chosen = choose_pivots(rows, pivots)
    placed = stored(in_cells(rows, chosen))
    cells = placed.groupBy("cell").agg(
        F.count(F.lit(1)).alias("n"), F.max("away").alias("radius"), F.max("length").alias("longest"),
        F.count_if("is_query").alias("queries"), F.max(F.when(F.col("is_query"), F.col("away"))).alias("reach"))
    order = Window.partitionBy("cell").orderBy("away", "row")
    nearest = placed.select("cell", "away", "length", F.row_number().over(order).alias("rank")).where(F.col("rank") <= k + 1)
    plan = needed(cells.toPandas(), nearest.toPandas(), chosen, k)
    plan = vectors.sparkSession.createDataFrame(
        plan.values.tolist(), "cell int, task int, blocks int, parts int, members array<int>, "
                              "needs array<struct<margin: double, length: double, reach: double>>")

    def fits(need: Column) -> Column:
        return need["margin"] + need["length"] * F.col("away") + need["reach"] * F.col("length") >= 0

    def nth(n: Column) -> Column:
        return F.sequence(F.lit(0), n - 1)

    mixed = F.xxhash64("row")
    data = placed.join(F.broadcast(plan), "cell").where(F.exists("needs", fits)).select(
        "task", F.explode(nth(F.col("blocks"))).alias("block"), F.pmod(mixed, "parts").cast("int").alias("part"),
        F.lit(False).alias("asks"), "row", "vec_id", "vector")
    groups = plan.select("task", "blocks", "parts", F.explode("members").alias("cell")).distinct()
    queries = placed.where("is_query").join(F.broadcast(groups), "cell").select(
        "task", F.pmod(mixed, "blocks").cast("int").alias("block"), F.explode(nth(F.col("parts"))).alias("part"),
        F.lit(True).alias("asks"), "row", "vec_id", "vector")
    found = data.unionByName(queries).groupBy("task", "block", "part").applyInArrow(
        lambda task: best_of_task(task, k), "query long, query_id long, row long, vec_id long, score long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
