"""Groups of near copies among rows made up for the tests."""

from __future__ import annotations

import itertools
import random

from kestrel.llm import near_copies
from kestrel.llm.near_copies import drop_near_copies, similar_groups


def test_a_row_without_id_links_its_neighbours(spark):
    docs = [(doc, " ".join(f"w{i}" for i in range(start, start + 100))) for doc, start in ((1, 0), (None, 10), (3, 20), (4, 500))]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in similar_groups(docs, words=1, percent=80).collect()}
    assert found == {1: 1, None: 1, 3: 1, 4: 4}
    assert sorted(r.doc_id for r in drop_near_copies(docs, words=1, percent=80).collect()) == [1, 4]


def test_links_in_a_large_family_of_edited_texts_equal_brute_force(spark):
    """Texts made up from one base with 0 to 40 of its 200 words replaced: some are linked, many just not."""
    rng = random.Random(5)
    texts = []
    for doc in range(150):
        text = [f"w{i}" for i in range(200)]
        for place in rng.sample(range(200), rng.choice((0, 4, 8, 12, 16, 25, 40))):
            text[place] = f"x{rng.randrange(60)}" if doc % 3 else f"own{doc}-{place}"
        texts.append(text[: 200 - doc % 7])
    sets = [set(t) for t in texts]
    component = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 88 * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    assert 20 < len(set(component)) < 140
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in similar_groups(docs, words=1, percent=88).collect()}
    assert found == dict(enumerate(component))


def test_texts_are_read_into_sets_without_a_shuffle(spark, monkeypatch):
    below, stored = [], near_copies.stored

    def planned(df, folder, name):
        lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
        for at, line in enumerate(lines):
            if "MapInArrow" in line:
                depth = line.index("MapInArrow")
                below.append([])
                for later in lines[at + 1:]:
                    if len(later) - len(later.lstrip(" :+-*()0123456789")) <= depth:
                        break
                    below[-1].append(later)
        return stored(df, folder, name)

    monkeypatch.setattr(near_copies, "stored", planned)
    docs = spark.createDataFrame([(i, f"one two three {i // 2}") for i in range(6)], "doc_id long, text string")
    assert sorted(r.component_id for r in similar_groups(docs, words=1, percent=90).collect()) == [0, 0, 2, 2, 4, 4]
    assert len(below) == 2 and all(below)
    assert not [line for lines in below for line in lines if "Exchange" in line or "Join" in line]
