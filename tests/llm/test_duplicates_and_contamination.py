"""Near duplicates and benchmark passages against brute force over small invented texts."""

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelspark.llm import decontaminate, near_dedup
from panelspark.llm.text_arrays import LETTERS_DIGITS, Words, text_slices


def _texts(seed, n):
    """Invented texts in families: some with a few words changed, some short, some alike."""
    draw = random.Random(seed)
    out = []
    while len(out) < n:
        words = [f"w{draw.randint(0, 3000)}" for _ in range(draw.choice((3, 8, 60, 150)))]
        for _ in range(draw.choice((1, 1, 2, 4))):
            changed = [f"x{draw.randint(0, 99)}" if draw.random() < draw.choice((0, 0.01, 0.03)) else w for w in words]
            out.append(" ".join(changed))
    return out[:n]


def _shingles(text):
    words = text.lower().split()
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)] or ([tuple(words)] if words else [])
    return collections.Counter(runs)


def test_classes_match_brute_force(spark):
    texts = _texts(3, 150)
    shingles = [_shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            shared = sum((shingles[i] & shingles[j]).values())
            if shared >= 0.8 * sum((shingles[i] | shingles[j]).values()):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    found = near_dedup.duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["class_id"] for r in found.collect()} == dict(enumerate(root))
    assert len(set(root)) < len(texts)


def test_signature_agreement_estimates_weighted_overlap():
    a = "to be or not to be that is " * 12 + "the question " * 5
    b = "to be or not to be that is " * 7 + "the question " * 9
    (_, _, data, bounds), = text_slices(pa.array([a, b]))
    owner, shingles, counts = near_dedup.shingle_counts(data, bounds)
    signature = near_dedup.signatures(owner, shingles, counts, 2, 4000)
    exact = near_dedup.overlaps(pa.array([a]), pa.array([b]))[0]
    left, right = _shingles(a), _shingles(b)
    assert exact == pytest.approx(sum((left & right).values()) / sum((left | right).values()))
    assert np.mean(signature[0] == signature[1]) == pytest.approx(exact, abs=0.035)


def test_texts_without_a_common_centre_meet(spark):
    texts = sorted(set(_texts(11, 160)))
    shingles = [_shingles(t) for t in texts]
    near = set()
    for i in range(len(texts)):
        for j in range(i + 1, len(texts)):
            if sum((shingles[i] & shingles[j]).values()) >= 0.8 * sum((shingles[i] | shingles[j]).values()):
                near.add((i, j))
    rows = spark.createDataFrame([(bytes([i]), t, 1) for i, t in enumerate(texts)], "_node binary, _text string, _key long")
    roots = spark.createDataFrame([], "_node binary, _root binary")
    pairs = near_dedup._loose_pairs(rows.select("_key", "_node"), rows.select("_node", "_text"), roots, 0.8)
    found = {(r["_a"][0], r["_b"][0]) for r in pairs.collect()}
    assert near and near <= found
    assert len(found) < 3 * len(near)
    one_class = rows.select("_node", F.lit(b"0").alias("_root"))
    assert near_dedup._loose_pairs(rows.select("_key", "_node"), rows.select("_node", "_text"), one_class, 0.8).isEmpty()


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "_a long, _b long")
    roots = {r["_node"]: r["_root"] for r in near_dedup.components(edges).collect()}
    assert roots == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_odd_rows_have_classes(odd_documents):
    found = collections.Counter((r["doc_id"], r["class_id"]) for r in near_dedup.duplicate_classes(odd_documents).collect())
    assert found == {(1, 1): 1, (2, 1): 2, (3, 3): 1, (4, 3): 1, (5, 5): 1, (None, None): 1, (6, 6): 1, (7, 7): 1}
    kept = near_dedup.keep_one_per_class(odd_documents)
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "3", "5", "6", "7", "None"]
    assert kept.columns == odd_documents.columns
    assert near_dedup.duplicate_classes(odd_documents.limit(0)).count() == 0


def _expected_hits(text, items):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    hit, found = set(), set()
    for item, other in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (other or "").lower())
        size = min(10, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if size and tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_passages_match_brute_force(spark):
    draw = random.Random(5)
    items = [(i, " ".join(f"q{draw.randint(0, 400)}" for _ in range(draw.choice((4, 9, 10, 11, 30))))) for i in range(30)] + [(98, None), (99, ""), (7, "again an item of one id")]
    texts = []
    for i in range(120):
        words = [f"q{draw.randint(0, 400)}" for _ in range(draw.choice((2, 40, 90)))]
        if i % 3 == 0:
            passage = (draw.choice(items)[1] or "").split()
            start = draw.randint(0, 3)
            words[5:5] = passage[start : start + draw.choice((9, 10, 12, 30))]
        texts.append((i, ", ".join(words).title()))
    found = decontaminate.contamination(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], list(r["items"])) for r in found.collect()}
    assert got == {i: _expected_hits(t, items) for i, t in texts}
    assert any(n for _, n, _ in got.values())


def test_contamination_of_odd_rows(spark, odd_documents):
    items = spark.createDataFrame([("i", "no id here"), (None, "word3 of a made up text. word4")], "item_id string, text string")
    rows = decontaminate.contamination(odd_documents, items).collect()
    assert len(rows) == 9
    assert {r["doc_id"] for r in rows if r["contaminated"]} == {None, 1, 2}
    assert {r["doc_id"] for r in decontaminate.without_contaminated(odd_documents, items).collect()} == {3, 4, 5, 6, 7}
    assert decontaminate.contamination(odd_documents, items.limit(0)).where("contaminated").count() == 0


def test_words_keep_to_their_text():
    (_, _, data, bounds), = text_slices(pa.array(["ab", "cd e", None, "AB"]))
    words = Words(data, bounds, LETTERS_DIGITS)
    assert words.text.tolist() == [0, 1, 1, 3]
    assert words.hash[0] == words.hash[3] != words.hash[1]


def test_rows_that_share_an_id_keep_their_different_texts(spark):
    one, two = (" ".join(f"{w}{i}" for i in range(30)) for w in "ab")
    rows = [(1, one, 1), (5, one, 2), (5, two, 3), (5, two, 3), (None, two, 4), (None, "no id", 5), (None, None, 6), (7, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _first int")
    kept = sorted((tuple(r) for r in near_dedup.keep_one_per_class(docs).collect()), key=str)
    assert kept == sorted([(1, one, 1), (5, two, 3), (None, "no id", 5), (7, "", 7)], key=str)
    assert near_dedup.keep_one_per_class(docs.limit(0)).count() == 0
