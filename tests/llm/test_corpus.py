"""Corpus operators against brute force, round trips and odd rows. All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodestar.llm import (components, language_id, line_dedup, mixing, near_vectors, ngram_join, packing, quality,
                          repeated_spans, sharding, url_filter)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _range string, size string"


def words(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 120)
    texts = [base, base, base.replace(" a", " b", 3), words(2, 60) + "\n" + words(3, 40), "\n" + words(3, 40),
             None, "", " \n\t ", "one two", words(4, 5000), words(5, 30) + "\n" + base[:300]]
    rows = [(i, t, "en" if i % 2 else None, [None, "x", "y"][i % 3], None, "a", "b") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[0]], DOCS)


@pytest.fixture(scope="module")
def texts(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def grouped(items, linked):
    """Brute-force components: the least id reachable from every item."""
    label = [i for i, _ in items]
    changed = True
    while changed:
        changed = False
        for a, x in enumerate(items):
            for b, y in enumerate(items[:a]):
                if label[a] != label[b] and linked(x[1], y[1]):
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_components(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 50), (60, 50), (7, 7)]
    found = components.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(31)}, 50: 50, 60: 50, 100: 50}


def test_ngram_join_equals_brute_force(docs, texts):
    def shingles(text):
        w = text.lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    def linked(x, y):
        a, b = shingles(x), shingles(y)
        return bool(a and b) and 100 * len(a & b) >= 75 * len(a | b)

    expected = sorted((i, len(shingles(t)), c) for (i, t), c in zip(texts, grouped(texts, linked)))
    assert sorted(map(tuple, ngram_join.ngram_join(docs).collect())) == expected
    assert ngram_join.ngram_join(docs.limit(0)).count() == 0


def test_shared_shingles_are_counted_once_over_many_tasks(spark):
    base = words(70, 60).split()
    texts = {i: " ".join(base[:30 + i] + words(71 + i, 30).split()) for i in range(6)}
    sets = {i: ngram_join.word_shingles(t, 5) for i, t in texts.items()}
    keys = {i: ngram_join.set_key(s) for i, s in sets.items()}
    component = {i: i // 2 for i in texts}
    expected = {keys[i]: sum(any(x in sets[j] for j in texts if component[j] != component[i]) for x in s)
                for i, s in sets.items()}
    rows = spark.createDataFrame([(keys[i], component[i], t) for i, t in texts.items()], "key long, a long, text string")
    found = ngram_join.shared_outside(rows, 5, 50)
    assert [(r.key, r.outside) for r in found.orderBy("key").collect()] == sorted(expected.items())


def test_families_near_the_limit_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 7)
    monkeypatch.setattr(ngram_join, "HELD_COUNTS", 50)
    r, base = random.Random(6), words(50, 90).split()
    texts = []
    for i in range(60):
        text = list(base)
        for _ in range(r.randint(1, 5)):
            text[r.randrange(90)] = f"new{r.randrange(40)}"
        texts.append(" ".join(text))

    def linked(x, y):
        a, b = ({tuple(z[i:i + 5]) for i in range(86)} for z in (x.split(), y.split()))
        return 100 * len(a & b) >= 75 * len(a | b)

    expected = grouped(list(enumerate(texts)), linked)
    found = ngram_join.ngram_join(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == expected


def test_hashes_travel_in_three_quarters_of_their_size():
    hashes = np.sort(np.random.default_rng(1).integers(0, 2 ** 64, 600_000, dtype=np.uint64))
    some = hashes[200_000:225_000]
    raw = repeated_spans.to_bytes(some)
    assert (repeated_spans.from_bytes(raw) == some).all()
    assert pa.compress(raw, "lz4_raw").size < 0.78 * some.nbytes
    assert len(repeated_spans.from_bytes(repeated_spans.to_bytes(some[:0]))) == 0


def test_sketches_differ_no_more_than_their_sets():
    every = np.random.default_rng(2).integers(0, 2 ** 64, 900, dtype=np.uint64)
    for start, end in [(0, 300), (20, 320), (200, 800), (300, 600)]:
        a, b = (np.frombuffer(ngram_join.sketch(x), np.uint64) for x in (every[:300], every[start:end]))
        differ, apart = int(np.bitwise_count(a ^ b).sum()), len(np.setxor1d(every[:300], every[start:end]))
        assert apart / 4 <= differ <= apart


def test_repeated_strings_equal_brute_force(docs, texts):
    length, raw = 200, [t.encode() for _, t in texts]
    strings = [r[i:i + length] for r in raw for i in range(len(r) - length + 1)]
    often = {s for s in set(strings) if strings.count(s) > 1} if len(strings) < 2000 else None
    if often is None:
        seen, often = set(), set()
        for s in strings:
            (often if s in seen else seen).add(s)
    expected = []
    for (i, _), r in zip(texts, raw):
        cut = np.zeros(len(r), bool)
        for at in range(len(r) - length + 1):
            if r[at:at + length] in often:
                cut[at:at + length] = True
        expected.append((i, len(r), bytes(np.frombuffer(r, np.uint8)[~cut])))
    found = repeated_spans.cut_repeats(docs).select("doc_id", "n_bytes", "kept").collect()
    assert sorted((r.doc_id, r.n_bytes, bytes(r.kept)) for r in found) == sorted(expected)


def test_lines_keep_the_first_of_each_group(spark):
    line = "the quick brown fox jumps over the lazy dog near the river bank every single morning"
    rows = [(1, line + "\nkept here"), (2, line.upper() + "\nother"), (3, line.replace("single", "singla") + "\n\nx"),
            (4, None), (5, "")]
    found = line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in found] == [rows[0][1], "other", "\nx", None, ""]
    assert [r.n_removed for r in found] == [0, 1, 1, 0, 0]


def test_lines_with_one_word_replaced_are_removed(spark):
    lines = ["the committee will publish its final report on the new harbour before the end of march",
             "visitors can reach the old observatory by bus from the central station every twenty minutes in summer"]
    rows = [(1, "\n".join(lines)), (2, lines[0].replace("harbour", "airport")), (3, lines[1].replace("central", "western"))]
    found = line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.n_removed for r in found] == [0, 1, 1]


def test_similar_lines_equal_brute_force(spark):
    r = random.Random(8)
    lines = [words(100 + i, r.choice([2, 4, 9, 20])) for i in range(60)]
    for line in lines[:40]:
        # Clear cases: one letter in a long line replaced, or half of the line.
        lines.append(line[:-1] + "#" if len(line) > 40 else line[:len(line) // 2] + words(r.random(), 3))
    r.shuffle(lines)

    def linked(x, y):
        a, b = ({z[i:i + 5] for i in range(max(1, len(z) - 4))} for z in (x, y))
        return 4 * len(a & b) >= 3 * len(a | b)

    first = grouped(list(enumerate(lines)), linked)
    texts = ["\n".join(lines[i:i + 4]) for i in range(0, 100, 4)]
    found = line_dedup.dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    kept = [line for r in found.orderBy("doc_id").collect() for line in r.text.split("\n") if line]
    assert kept == [line for i, line in enumerate(lines) if first[i] == i]


def test_one_of_equal_rows_keeps_its_lines(spark):
    rows = [(1, "a line that stands in both rows\n\nand another one")] * 2 + [(2, "something else entirely")]
    found = line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text, r.n_removed) for r in found) == [(1, "", 2), (1, rows[0][1], 0), (2, rows[2][1], 0)]


def test_distinct_documents_are_told_apart_by_row(spark):
    rows = [(1, words(20, 50)), (2, words(20, 50)), (2, words(21, 50)), (3, words(22, 50)), (3, words(22, 50)), (4, None)]
    found = ngram_join.distinct_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([rows[0], rows[2], rows[3], rows[5]], key=str)


def test_near_vectors_equal_brute_force(spark):
    random_ = np.random.default_rng(0)
    base = random_.standard_normal((40, 16))
    rows = np.concatenate([base, base[:20] + 0.05 * random_.standard_normal((20, 16)), base[:3]]).tolist()
    rows += [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [1.0, 2.0]]
    found = near_vectors.near_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>"))
    x = np.array(rows[:63])
    x /= np.linalg.norm(x, axis=1)[:, None]
    links = [*((x @ x.T >= 0.95).sum(axis=1) - 1).tolist(), 0, 0, 0, 0, 0]
    assert [r.n_links for r in found.orderBy("vec_id").collect()] == links


def test_near_vectors_of_two_lengths(spark):
    random_ = np.random.default_rng(4)
    rows = []
    for dim in (12, 30):
        base = random_.standard_normal((150, dim))
        rows += np.concatenate([base, base[:60] + 0.01 * random_.standard_normal((60, dim)), base[:9] * 2]).tolist()
    found = near_vectors.near_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>"))

    def linked(x, y):
        return len(x) == len(y) and np.dot(x, y) >= 0.95 * np.linalg.norm(x) * np.linalg.norm(y)

    expected = grouped(list(enumerate(map(np.array, rows))), linked)
    assert [(r.component_id, r.kept) for r in found.orderBy("vec_id").collect()] == [(c, c == i) for i, c in enumerate(expected)]


def test_mixing_meets_targets_exactly(docs):
    plan = mixing.mix(docs).toPandas()
    by_source = plan.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"))
    assert (by_source["target"] - by_source["taken"]).abs().max() <= 0.5
    assert (plan["taken"] <= 3 * plan["size"]).all()
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0] == plan["taken"].sum()


def test_shards_have_gapless_slots(docs):
    shards = sharding.assign_shards(docs, 3).toPandas()
    assert len(shards) == docs.count()
    for _, shard in shards.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))


def test_shards_keep_equal_texts_together_and_are_even(spark):
    # Forty texts of one to seven copies, one with enough copies for more than a shard, and an empty table.
    rows = [(1000 * i + j, f"text {i} " * (20 + i)) for i in range(40) for j in range(1 + i % 7)]
    rows += [(90_000 + j, "copied often " * 20) for j in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    shards = sharding.assign_shards(docs, 3).toPandas().merge(docs.toPandas(), on="doc_id")
    spread = shards.groupby("text")["shard"].nunique()
    assert spread.drop("copied often " * 20).max() == 1
    sizes = shards.groupby("shard")["size"].sum()
    assert len(sizes) == 3 and sizes.max() < 1.1 * sizes.mean()
    assert sharding.assign_shards(docs.where("false"), 3).count() == 0


def test_packing_is_a_round_trip(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(docs.dropDuplicates(["doc_id"]), path, length=256).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in dict(texts).items():
        own = pieces[pieces["doc_id"] == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum().tolist()[:-1]]
        assert sequence["length"].sum() <= 256


def test_quality_counts_and_verdict(spark):
    good = words(7, 100)
    rows = [(1, good), (2, None), (3, " ".join(w + "***" for w in good.split())), (4, (good + "\n") * 2)]
    found = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.kept for r in found] == [True, False, False, False]
    assert [r.n_repeat_words for r in found] == [0, 0, 0, 200]
    assert [r.n_dup_lines for r in found] == [0, 0, 0, 1]


def test_doubled_words_are_rejected(spark):
    doubled = " ".join(f"{w} {w} {w} {w}" for w in words(23, 40).split())
    found = quality.judge_documents(spark.createDataFrame([(1, doubled)], "doc_id long, text string")).first()
    assert not found.base_failed and not found.kept


def test_scripts_without_spaces_are_no_unbroken_strings(spark):
    japanese = "\n".join(chr(0x4E00 + i) * 3 + "の町では、毎年春になると大きな祭りが開かれ、多くの人が遠くから集まってくる。" for i in range(30))
    unbroken = " ".join(w * 9 for w in words(24, 40).split())
    found = quality.judge_documents(spark.createDataFrame([(1, japanese), (2, unbroken)], "doc_id long, text string"))
    assert {r.doc_id: r.kept for r in found.collect()} == {1: True, 2: False}


def test_language_of_held_out_texts(spark):
    r = random.Random(3)

    def sentence(syllables):
        return " ".join("".join(r.choices(syllables, k=3)) for _ in range(30))

    kinds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "ver"]}
    rows = [(i, sentence(kinds[k]), k) for i, k in enumerate(["aa", "bb"] * 30)] + [(90, None, "aa"), (91, "12 !", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn(docs.where("doc_id < 40"))
    found = {x.doc_id: x.lang_pred for x in language_id.identify(docs, model).collect()}
    assert found == {i: k if i < 90 else "und" for i, _, k in rows}


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block"), ("b.a.com", "/x/", "allow")],
                                  "host string, path string, verdict string")
    urls = ["http://A.com/x/1", "http://b.a.com/x/?q", "https://a.com", "http://ba.com/x/", None, "none", "http://a.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [r.rule for r in found] == ["a.com/x/", "b.a.com/x/", None, "com/", None, None, None]
    assert [r.verdict for r in found] == ["block"] + ["allow"] * 6
