"""Tokenize documents and pack them into sequences of fixed length by first-fit decreasing."""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodestar.llm.tables import slices, worker_copy

#: Documents of one randomised group, which one task packs.
DOCS_PER_GROUP = 4_000

PIECE = ("doc_id long, start long, length long, ids binary, doc_tokens long, group int, "
         "sequence_id long, offset long")


class WordTokenizer:
    """Token ids of whole texts by a tokenizer that never looks across white space.

    Most words of a corpus have been seen before, so ids are kept by word, and for the parts into
    which the tokenizer splits words; only new parts reach the tokenizer. The ids equal those of
    encoding each text at once. The file must hold a BPE model with an end-of-word suffix and start
    its pre-tokenization with a split by a pattern.
    """

    #: Words and parts kept in memory by each Python worker (about 200 MB).
    KEPT = 800_000

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        rules = json.loads(definition)
        self.pattern = regex.compile(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        suffix = rules["model"]["end_of_word_suffix"]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.special = [t["content"] for t in rules["added_tokens"]]
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def encode_whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def learn_parts(self, parts: list[str]) -> None:
        joined = self.tokenizer.encode_batch_fast([" ".join(parts)], add_special_tokens=False)[0]
        ids = np.array(joined.ids, dtype="<u4")
        ends = np.flatnonzero(self.ends[ids]) + 1
        if len(ends) == len(parts):
            raw, bounds = ids.tobytes(), [0, *(4 * ends).tolist()]
            self.parts.update(zip(parts, (raw[a:b] for a, b in zip(bounds, bounds[1:]))))
        else:
            self.parts.update((part, self.encode_whole(part)) for part in parts)

    def learn(self, words: list[str]) -> None:
        joined = " ".join(words)
        normal = self.tokenizer.normalizer.normalize_str(joined).split(" ")
        if len(normal) != len(words) or any(s in joined for s in self.special):
            self.words.update((w, self.encode_whole(w)) for w in words)
            return
        split = [self.pattern.findall(w) for w in normal]
        if new := list({part for parts in split for part in parts if part not in self.parts}):
            self.learn_parts(new)
        self.words.update((w, b"".join([self.parts[p] for p in parts])) for w, parts in zip(words, split))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text.

        The texts' different words are looked up once each; their ids are then gathered by word number.
        """
        if len(self.words) > self.KEPT:
            self.words.clear()
        if len(self.parts) > self.KEPT:
            self.parts.clear()
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        numbered = split.flatten().dictionary_encode()
        words = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        # White space at either end of a text makes an empty word.
        self.words[""] = b""
        if new := [word for word in words if word not in self.words]:
            self.learn(new)
        known = [self.words[word] for word in words]
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        ids, starts = np.frombuffer(b"".join(known), "<u4"), np.cumsum(sizes) - sizes
        at = numbered.indices.to_numpy()
        counts = sizes[at]
        ends = np.r_[0, np.cumsum(counts)]
        places = np.repeat(starts[at] - ends[:-1], counts)
        places += np.arange(ends[-1])
        gathered = ids[places]
        bounds = ends[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
        return [gathered[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length: longest first, each into the first bin with room.

    The free room of the bins is the bottom row of a tournament tree whose inner nodes hold the
    larger of their children, so the first bin with room is found by walking down from the root.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """The documents' token ids in sequences of at most ``length``.

    Every document is its ids followed by ``end_id``, cut into pieces of ``length`` and a rest.
    Randomised groups of documents are packed independently by first-fit decreasing. Returns one row
    per piece: ``doc_id, start, length, ids`` (little-endian unsigned 32-bit), ``doc_tokens,
    sequence_id, offset``. The tokenizer file is read where the job is started.

    Null and blank texts are the end id alone. Repeated rows and ids are separate documents.
    """
    groups = max(1, -(-docs.count() // DOCS_PER_GROUP))
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")})
    end = np.array([end_id], "<u4").tobytes()
    columns = [part.split()[0] for part in PIECE.split(", ")]
    schema = pa.schema([(n, pa.binary() if n == "ids" else pa.int32() if n == "group" else pa.int64())
                        for n in columns])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_copy(tokenizer, WordTokenizer).encode
        for batch in batches:
            ids, group, texts = (batch.column(i).to_pylist() for i in range(3))
            for a, b in slices(texts, 2_000_000):
                rows = []
                for doc_id, g, raw in zip(ids[a:b], group[a:b], encode(texts[a:b])):
                    raw += end
                    n = len(raw) // 4
                    rows += [(doc_id, start, min(length, n - start), raw[4 * start:4 * (start + length)],
                              n, g, None, None) for start in range(0, n, length)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema)

    def fill(table: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(table["length"].to_numpy(), length)
        number = (table["group"][0].as_py() << 32) + bins
        return (table.set_column(columns.index("sequence_id"), "sequence_id", pa.array(number))
                .set_column(columns.index("offset"), "offset", pa.array(offsets)))

    text = F.coalesce("text", F.lit(""))
    dealt = docs.select(F.col("doc_id").cast("long"),
                        F.pmod(F.xxhash64("doc_id", text), F.lit(groups)).cast("int").alias("group"),
                        text.alias("text"))
    return dealt.mapInArrow(pieces, PIECE).groupBy("group").applyInArrow(fill, PIECE).drop("group")
