"""Near-duplicate groups against all pairs compared by brute force."""

from __future__ import annotations

import random
import re

from loadline.llm.components import connected_components
from loadline.llm.near_duplicates import near_duplicates


def brute_force(texts, words, percent):
    sets = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        width = min(words, len(own))
        sets.append({tuple(own[i : i + width]) for i in range(len(own) - width + 1)} if own else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if x == high else x for x in group]
    return [(i, len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


def test_groups_equal_brute_force(make_docs):
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "ONE", "One two", "one  two\v", "Ä b", "ä b", "a b c", "c b a"]
    for _ in range(12):
        base = [f"w{rng.randrange(900)}" for _ in range(rng.choice([8, 60, 300]))]
        for _ in range(rng.randrange(1, 12)):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4, 9])):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            texts.append(rng.choice([" ", "\n"]).join(copy))
    rng.shuffle(texts)
    got = sorted(tuple(r) for r in near_duplicates(make_docs(texts), words=3, percent=85).collect())
    assert got == brute_force(texts, 3, 85)


def test_no_documents_and_no_links(make_docs):
    assert near_duplicates(make_docs(["a"]).limit(0)).count() == 0
    assert [tuple(r) for r in near_duplicates(make_docs(["a b c d e f"])).collect()] == [(0, 2, 0, True)]


def test_long_chains_are_one_component(spark):
    rows = [(i, i + 1) for i in range(40)] + [(99, 98), (98, 99), (98, 98)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(rows, "node long, other long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {99: 98}
