"""Spelling variants against brute force. All words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from lodestar.llm import spelling


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts):
    runs = [w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    n = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in runs)
    n = {w: c for w, c in n.items() if c >= 2 and len(w) >= 7}
    form, n_near = {}, {}
    for w in n:
        others = [o for o in n if near(w, o)]
        n_near[w] = len(others)
        best = min(others, key=lambda o: (-n[o], o), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
    rows = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n[w], n_near[w], n[form[w]] if form[w] else None))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    base = ["".join(r.choices("abcdeéÀ", k=r.randint(6, 11))) for _ in range(60)]
    words = []
    for w in base:
        words += [w] * r.choice([2, 30, 200])
        for _ in range(12):
            at, kind = r.randrange(len(w)), r.choice("idr")
            new = r.choice("abcdeÀ")
            changed = w[:at] + (new if kind != "d" else "") + w[at + (kind != "i"):]
            words += [changed] * r.choice([1, 2, 2, 3, 20])
            if r.random() < 0.3:
                words += [changed[1:], changed[1:].upper()]
    words += ["x" * 5000, "x" * 5001] * 2 + ["x" * 4999 + "y"] * 30
    r.shuffle(words)
    return [" ".join(words[i::40]) + ", " for i in range(40)] + [None, "", " -- 123 ", "naïveté" * 3]


@pytest.mark.parametrize("task_words", [20_000, 10])
def test_equals_brute_force(spark, texts, monkeypatch, task_words):
    monkeypatch.setattr(spelling, "TASK_WORDS", task_words)
    monkeypatch.setattr(spelling, "LEAF_WORDS", 5)
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert sorted(map(tuple, spelling.spelling_variants(docs).collect()), key=str) == expected(texts)


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
