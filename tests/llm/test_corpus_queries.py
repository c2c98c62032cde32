"""Corpus queries against plain versions, over generated tables and odd rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from kestrel.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.01", "made up", "empty"])
def folder(request, spark, tables_dir, tmp_path_factory):
    if request.param == "sf0.01":
        return f"{tables_dir}/sf0.01"
    # invented rows: NULLs, blanks, copies, near copies, a shared passage, one very long text
    passage = " ".join(f"shared{i}" for i in range(70))
    near = [f"w{i}" for i in range(200)]
    texts = [None, "", "  \t\n", "one", "Two words", "a b c a b c d", "x\n\nx\ny # | <b>", passage, f"before {passage} after",
             f"{passage} {passage}", " ".join(near), " ".join([*near[:90], "OTHER", *near[91:]]), " ".join(near).upper(),
             " ".join(near[:190]), "long " * 30000 + "end", "\x1cA\xa0b\x85 é İ ΑΣ.", "same text", "same text", "same text",
             "Released under the MIT License.\nLicensed under CC BY-NC 4.0."] + [f"{passage} tail {i}" for i in range(40)]
    docs = [(i if i != 4 else None, text, None if i % 5 == 0 else f"s{i % 3}", 1.5) for i, text in enumerate(texts)]
    pages = [(0, "http://a.example/x?y=1", "<p>one<p>two &amp; three"), (1, None, None), (2, "http://a.example/x", ""),
             (3, "no host", "<article>" + "é " * 50000), (4, "http://b.example", "<p>one<p>two &amp; three")]
    if request.param == "empty":
        docs, pages = [], []
    out = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(docs, "doc_id long, text string, source string, size double").write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{out}/pages.parquet")
    return out


@pytest.fixture(scope="module")
def docs(spark, folder):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()]


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=lambda r: tuple((x is not None, x) for x in r))


def ordered(expected):
    return sorted(expected, key=lambda r: tuple((x is not None, x) for x in r))


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def encode(texts, end_id):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [x.ids + [end_id] for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_packed_sequences(spark, folder, docs):
    found = queries.packed_sequences(spark, folder).collect()
    ids = dict(zip((d for d, *_ in docs), encode([t for _, t, _ in docs], 2)))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in found:
        pieces[p.doc_id].append((p.start, p.length))
        sequences[p.sequence_id].append((p.offset, p.length))
        assert p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == crc(ids[p.doc_id][p.start:p.start + p.length])
    assert set(pieces) == set(ids)
    for cut, size in [(pieces[d], len(ids[d])) for d in ids] + [(s, None) for s in sequences.values()]:
        at = 0
        for start, length in sorted(cut):
            assert start == at and length > 0
            at += length
        assert at == size if size else at <= 4096 and at & (at - 1) == 0 or at == 4096


def test_token_files(spark, folder, docs):
    expected, start = [], 0
    for (doc, *_), ids in sorted(zip(docs, encode([t for _, t, _ in docs], 1)), key=lambda x: (x[0][0] is not None, x[0][0])):
        expected.append((doc, start, len(ids), crc(ids)))
        start += len(ids)
    assert rows(queries.token_file_contents(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32") == ordered(expected)


def test_exact_copies(spark, folder, docs):
    groups = defaultdict(list)
    for doc, text, _ in docs:
        groups[text or ""].append(doc)
    top = lambda ids: max(ids, key=lambda x: (x is not None, x))
    expected = [(doc, top(ids), len(ids), doc == top(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for doc in ids]
    found = queries.exact_copy_groups(spark, folder)
    assert rows(found, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == ordered(expected)


def test_repeated_passages(spark, folder, docs):
    words = {doc: WORD.findall(text or "") for doc, text, _ in docs}
    first = {}
    for doc in sorted(d for d in words if d is not None):
        for i in range(len(words[doc]) - 49):
            first.setdefault(tuple(words[doc][i:i + 50]), doc)
    expected = []
    for doc, own in words.items():
        gone = set()
        for i in range(len(own) - 49 if doc is not None else 0):
            if first[tuple(own[i:i + 50])] < doc:
                gone.update(range(i, i + 50))
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        expected.append((doc, len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert rows(queries.repeated_passages(spark, folder), "doc_id", "n_words", "n_removed", "kept_sha256") == ordered(expected)


def test_near_copies(spark, folder, docs):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets, holders = {}, defaultdict(list)
    for doc, text, _ in docs:
        own = WORD.findall((text or "").translate(lower))
        sets[doc] = {tuple(own[i:i + 3]) for i in range(max(1, len(own) - 2))} if own else set()
        for gram in sets[doc]:
            holders[gram].append(doc)
    root = {doc: doc for doc in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for doc, grams in sets.items():
        for other, both in Counter(o for g in grams for o in holders[g]).items():
            if 100 * both >= 90 * (len(grams) + len(sets[other]) - both) and doc is not None and other is not None:
                a, b = sorted((find(doc), find(other)))
                root[b] = a
    expected = [(doc, len(sets[doc]), find(doc)) for doc in sets]
    assert rows(queries.near_copy_groups(spark, folder), "doc_id", "n_shingles", "component_id") == ordered(expected)


def test_quality_counts(spark, folder, docs):
    expected = []
    for doc, text, _ in docs:
        text = text or ""
        own, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        expected.append((doc, len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
                         len(repeated), len(own) < 50 or 2 * len(repeated) > len(own)))
    found = queries.quality_verdicts(spark, folder)
    assert rows(found, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == ordered(expected)
    assert found.filter("base_failed AND kept").isEmpty()


def test_quality_keeps_good_and_rejects_noise(spark, folder, tables_dir):
    if not folder.startswith(tables_dir):
        pytest.skip("needs the labelled documents")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = queries.quality_verdicts(spark, folder).filter("n_words >= 50").join(labels, "doc_id").select("quality", "kept").collect()
    good, bad = ([r.kept for r in judged if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.1 * len(bad)


def test_source_mix(spark, folder, docs):
    size = {doc: len(WORD.findall(text or "")) for doc, text, _ in docs}
    totals = defaultdict(int)
    for doc, _, source in docs:
        totals[source] += size[doc]
    names = sorted(totals, key=lambda s: (s is None, (s or "").encode()))
    weight, target = {s: i % 3 + 1 for i, s in enumerate(names)}, dict.fromkeys(names, 0.0)
    left, free = float(sum(totals.values())), set(names)
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 3 * totals[s]}
        for s in full or free:
            target[s] = 3.0 * totals[s] if full else share[s]
        left, free = left - sum(3 * totals[s] for s in full), free - full if full else set()
    source, taken = {doc: s for doc, _, s in docs}, defaultdict(int)
    found = queries.source_mix(spark, folder).collect()
    assert len(found) == len(docs)
    for r in found:
        assert (r.size, r.source_size) == (size[r.doc_id], totals[source[r.doc_id]])
        assert math.isclose(r.target, target[source[r.doc_id]], rel_tol=1e-9, abs_tol=1e-6)
        assert r.taken <= 3 * r.size and r.taken == r.copies * r.size
        taken[source[r.doc_id]] += r.taken
    if folder.endswith("sf0.01"):
        assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] for s in names)
    assert Counter(found) == Counter(queries.source_mix(spark, folder).collect())


def test_archived_pages(spark, folder):
    pages = [tuple(r) for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html").collect()]
    last = {}
    for page, _, html in pages:
        last[html or ""] = max(page, last.get(html or "", page))
    expected = [(page, url, len((html or "").encode()), base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode(),
                 "response" if last[html or ""] == page else "revisit", None if last[html or ""] == page else last[html or ""])
                for page, url, html in pages]
    found = queries.archived_pages(spark, folder)
    assert rows(found, "page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to") == ordered(expected)


def test_document_licences(spark, folder, docs):
    notices = {r"Released under the MIT License\.": "MIT", r"Licensed under CC BY-NC (\d\.\d)\.": r"CC-BY-NC-\1",
               r"Licensed under the Apache License, Version (\d\.\d)\.": r"Apache-\1", r"All rights reserved\.": "All-rights-reserved",
               r"This work is licensed under the GNU General Public License, version (\d)\.": r"GPL-\1"}
    expected = Counter()
    for doc, text, _ in docs:
        for pattern, name in notices.items():
            for m in re.finditer(rf"(?m)^{pattern}$", text or ""):
                expected[doc, m.expand(name)] += 1
    assert rows(queries.document_licences(spark, folder), "doc_id", "licence", "times") == ordered((*k, n) for k, n in expected.items())
