"""Identify languages by prediction by partial matching: the language that codes a text shortest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.tables import worker_copy

#: Labelled documents per language from which the statistics are learned.
SAMPLE_DOCS = 2_000

#: Bytes of context; each coded byte and its context make one gram.
ORDER = 3
UNDETERMINED = "und"


def code_points(text: str) -> np.ndarray:
    """The text's UTF-8 bytes with A-Z lower-cased, after ``ORDER`` line feeds as first context."""
    return np.frombuffer(b"\n" * ORDER + text.encode().lower(), dtype=np.uint8)


def gram_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            grams = []
            for text in texts:
                b = code_points(text).astype(np.int64)
                grams.append(((b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:]))
            values, n = np.unique(np.concatenate(grams), return_counts=True)
            yield pd.DataFrame({"lang": lang, "gram": values, "n": n})


class ContextTrees:
    """Per-language byte context trees of order 3 to 0 with frozen counts and escapes.

    In a context seen T times with D different next bytes, a byte seen n times has probability
    n / (T + D), and the escape to the context one byte shorter D / (T + D); below order 0 all bytes
    are equally likely. The code lengths of every byte in every context that occurs in training are
    worked out once; a context that never occurred costs what its longest known suffix costs.
    """

    def __init__(self, languages: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray):
        self.languages, self.lang, self.n = languages, lang, n
        parts = np.stack([(gram >> shift) & 255 for shift in (24, 16, 8, 0)])
        used = np.unique(parts)
        # Symbol 0 stands for every byte that training never showed.
        self.symbol = np.zeros(256, np.int32)
        self.symbol[used] = np.arange(1, len(used) + 1)
        size, n_lang = len(used) + 1, len(self.languages)
        a, b, c, d = self.symbol[parts].astype(np.int64)
        below = np.full((n_lang, 1, size), 1 / 256)
        contexts = [np.zeros_like(a), c, b * size + c]
        for known, context in zip((1, size, size ** 2), contexts):
            # A context's number modulo the count of shorter ones is the context without its first byte.
            below = self.refine(np.tile(below, (1, known // below.shape[1], 1)), context, d)
        longest, row = np.unique((a * size + b) * size + c, return_inverse=True)
        full = self.refine(below[:, longest % size ** 2], row, d)
        self.row = np.tile(np.arange(size ** 2, dtype=np.int32), size)
        self.row[longest] = size ** 2 + np.arange(len(longest), dtype=np.int32)
        table = np.concatenate([below, full], axis=1).reshape(n_lang, -1)
        self.lengths, self.size = np.ascontiguousarray(-np.log2(table).T.astype(np.float32)), size

    def refine(self, shorter: np.ndarray, context: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Probabilities one order up: ``shorter`` holds, per language and context, those to escape to."""
        flat = (self.lang * shorter.shape[1] + context) * shorter.shape[2] + symbol
        seen = np.bincount(flat, self.n, shorter.size).reshape(shorter.shape)
        total, different = seen.sum(2, keepdims=True), (seen > 0).sum(2, keepdims=True)
        known = np.maximum(total + different, 1)
        escape = np.where(total > 0, different / known, 1.0)
        return np.where(seen > 0, seen / known, escape * shorter)

    def bits(self, text: str) -> np.ndarray:
        """Code length of the whole text in each language."""
        s = self.symbol[code_points(text)]
        row = self.row[(s[:-3] * self.size + s[1:-2]) * self.size + s[2:-1]]
        return self.lengths[row * self.size + s[3:]].sum(axis=0, dtype=np.float64)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the shortest code and its share of the probability over all languages."""
        if not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        bits = self.bits(text)
        return self.languages[int(bits.argmin())], float(1 / np.exp2(np.clip(bits.min() - bits, -1000, 0)).sum())


def learn(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> dict:
    """The arguments of :class:`ContextTrees`, counted in labelled documents.

    About ``sample_docs`` documents per value of ``lang`` are read, chosen by a hash of the text. Rows
    whose text or ``lang`` is null are left out.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    share = {r["lang"]: min(1.0, sample_docs / r["count"]) for r in usable.groupBy("lang").count().collect()}
    languages = sorted(share)
    if not languages:
        return {"languages": [], "lang": np.empty(0, int), "gram": np.empty(0, int), "n": np.empty(0, int)}
    wanted = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col("lang")]
    sample = usable.where(F.xxhash64("text").cast("double") / 2.0 ** 64 + 0.5 <= wanted).select("lang", "text")
    counts = (sample.mapInPandas(gram_counts, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    return {"languages": languages, "lang": np.searchsorted(languages, counts["lang"].to_numpy(str)),
            "gram": counts["gram"].to_numpy(), "n": counts["n"].to_numpy()}


def identify(docs: DataFrame, model: dict) -> DataFrame:
    """``doc_id, lang_pred, score`` of every whole text, by what :func:`learn` returned.

    ``score`` is the language's probability if all are equally likely beforehand. A text that is null
    or has no letter is ``und`` with score 0. Repeated rows are predicted alike.
    """
    known = bool(model["languages"])
    statistics = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees = worker_copy(statistics, ContextTrees) if known else None
        for batch in batches:
            found = [trees.predict(text) if trees else (UNDETERMINED, 0.0) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [x for x, _ in found],
                                "score": [x for _, x in found]})

    return docs.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double")
