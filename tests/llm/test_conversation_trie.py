"""The conversation trie against a plain one. All turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from lodestar.llm import conversation_trie as ct

TURN = "conv_id long, turn int, role string, text string, key string, depth int"


def expected(rows, extra=()):
    turns = {c: [] for c in extra}
    for c, turn, role, text, *_ in rows:
        if c is not None:
            turns.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items()}
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    found = []
    for node, convs in members.items():
        under = [x for x in members if x[:len(node)] == node]
        parents = {x[:-1] for x in members if x}
        ids = ",".join(str(c) for c in sorted(c for c in convs if paths[c] == node))
        found.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                      sum(len(x) == len(node) + 1 for x in under), sum(x not in parents for x in under),
                      sum((len(members[x]) - 1) * len(x[-1][1]) for x in under if x), hashlib.sha256(ids.encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(2)
    found = []
    for c in range(150):
        for turn in range(r.choice([1, 2, 3, 5, 9, 30])):
            text = "same" if r.random() < 0.8 else r.choice(["x", "yy", None, "ä" * 50])
            found.append((c * 37, turn or None, r.choice(["user"] * 5 + [None]), text, "k", 1))
    long = [(9_001 + i, t, "user", "again", None, None) for i in range(3) for t in range(70)]
    return found + long + [(None, 1, "user", "lost", None, None), (7, 3, "user", "twice", None, None)] + [found[5]] * 2


@pytest.mark.parametrize("section, trie_turns", [(1_000, 200_000), (8, 50)])
def test_equals_plain_trie(spark, rows, monkeypatch, section, trie_turns):
    monkeypatch.setattr(ct, "SECTION", section)
    monkeypatch.setattr(ct, "TRIE_TURNS", trie_turns)
    monkeypatch.setattr(ct, "CHUNK_BITS", 5)
    silent = spark.createDataFrame([(1,), (37,), (None,), (99_999,)], "conv_id long")
    found = ct.conversation_trie(spark.createDataFrame(rows, TURN), silent).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows, [1, 99_999])


def test_tables_without_turns(spark):
    none = spark.createDataFrame([], TURN)
    assert ct.conversation_trie(none).collect() == []
    only = ct.conversation_trie(none, spark.createDataFrame([(4,), (5,)], "conv_id long")).collect()
    assert list(map(tuple, only)) == expected([], [4, 5])


def test_exit_nodes_match_a_plain_search():
    r = random.Random(3)
    trie, inserted = ct.ZFastTrie(), []
    for i in range(300):
        word = [0] + [r.choice([1, 1, 1, 2]) for _ in range(r.randint(1, 40))]
        path = [bytes(word[:d + 1]) for d in range(len(word))]
        whole = {n.path[n.end] for n in trie.nodes}
        deepest = max((d for d in range(1, len(path)) if path[d] in whole), default=0)
        found = trie.locate(path)
        assert (found.end if found else 0) == deepest
        trie.insert(path, 1, i)
        inserted.append(path)
    counts = {key: n for key, n, _ in trie.prefixes()}
    assert counts == {key: sum(key in p for p in inserted) for p in inserted for key in p[1:]}
