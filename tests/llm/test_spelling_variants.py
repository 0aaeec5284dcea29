"""Spelling variants compared with edits tried one by one."""

import random
from collections import Counter

import pytest

from panelspark.llm import spelling_variants


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(occurrences):
    n = {w: c for w, c in Counter(occurrences).items() if w and len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 5 * n[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return sorted((w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n)


def variants(df):
    return sorted(tuple(r) for r in spelling_variants.spelling_variants(df).collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_random_words_of_few_letters(spark, monkeypatch, seed):
    monkeypatch.setattr(spelling_variants, "TILE_ROWS", 200)
    draw = random.Random(seed)
    made = {"".join(draw.choice("abß") for _ in range(draw.randint(5, 9))) for _ in range(700)}
    occurrences = [w for w in sorted(made) for _ in range(draw.choice([1, 5, 6, 30, 150]))] + [None] * 9
    df = spark.createDataFrame([(w, 1) for w in occurrences], "word string, n int").repartition(5)
    assert variants(df) == plain_variants(occurrences)


def test_forms_lead_to_a_root(spark):
    counts = {"letters": 5 * 5**4, "letterz": 5 * 5**3, "lettrz": 5 * 5**2, "lettrzq": 5 * 5, "lxttrzq": 5}
    df = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)], "word string")
    assert {r[0]: r[2] for r in variants(df)} == dict.fromkeys(counts, "letters")


def test_words_of_odd_texts(spark, odd_documents):
    texts = spark.createDataFrame([(1, "ÀB1cd'É-ÿ Ünï漢x"), (2, None), (3, ""), (None, "Zz")], "doc_id long, text string")
    rows = [tuple(r) for r in spelling_variants.words(texts).collect()]
    assert rows == [(1, "Àb"), (1, "cd"), (1, "É"), (1, "ÿ"), (1, "Ünï"), (1, "x"), (None, "zz")]
    assert {r[0] for r in variants(spelling_variants.words(odd_documents))} == set()
    assert variants(texts.select("text").limit(0).toDF("word")) == []
