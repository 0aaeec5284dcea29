"""Tokens, secrets, archives, line rules, likelihood, classifiers and page text on small invented inputs."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from panelspark.llm import lattice_lm, line_rules, page_text, pieces, secrets, text_quality, toxicity, warc

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_tokens_equal_the_library(odd_documents):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = {r["doc_id"]: r["text"] or "" for r in odd_documents.collect()}
    rows = pieces.encoded(odd_documents, MODEL).collect()
    assert len(rows) == 9
    for row in rows:
        expected = library.encode(texts[row["doc_id"]])
        assert row["token_ids"] == expected and row["decoded"] == library.decode(expected) and row["n_corrected"] == 0


def test_merges_equal_the_library_on_random_signs():
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    lookup = pieces.WordLookup(pieces.PieceVocabulary(MODEL))
    draw = random.Random(2)
    texts = ["".join(draw.choice("  \n\taeinorstTHE.,é漢▁<0x>") for _ in range(draw.randint(0, 60))) for _ in range(400)]
    for text, (packed, decoded, corrected) in zip(texts, pieces.encode_texts(texts, lookup), strict=True):
        expected = library.encode(text)
        assert np.frombuffer(packed, np.int32).tolist() == expected and decoded == library.decode(expected) and not corrected


# The credentials below are made up for these tests.
SECRETS = [
    (1, "é password = 'hunter22x' and AKIA" + "Q" * 16),
    (2, "token: abc, api_key=" + "0123456789abcdef" * 2),
    (3, "ab"),
    (4, "ab" * 12 + "!"),
    (5, None),
]


def test_secrets_and_masking(spark, scratch_dir):
    docs = spark.createDataFrame(SECRETS, "doc_id long, text string").withColumn("n_chars", F.length("text"))
    rows = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in secrets.scan(docs, f"{scratch_dir}/a").collect()}
    assert rows == {1: [("assign", 2, 23), ("access", 29, 49)], 2: [("assign", 12, 52), ("hex", 20, 52)], 3: [], 4: [("hex", 0, 24)], 5: []}
    masked = {r["doc_id"]: (r["text"], r["n_chars"]) for r in secrets.with_masked_text(docs, f"{scratch_dir}/b").collect()}
    assert masked[1] == ("é [SECRET]' and [SECRET]", 24) and masked[2][0] == "token: abc, [SECRET]" and masked[3] == ("ab", 2) and masked[5] == (None, None)


def test_ledger_scans_only_new_pairs_of_content_and_rule(spark, scratch_dir):
    ledger = f"{scratch_dir}/ledger"
    docs = spark.createDataFrame(SECRETS, "doc_id long, text string")
    secrets.scan(docs, ledger, rules=secrets.RULES[:2])
    more = docs.union(spark.createDataFrame([(9, SECRETS[0][1]), (10, "secret=abcdefg")], "doc_id long, text string"))
    rows = {r["doc_id"]: len(r["secrets"]) for r in secrets.scan(more, ledger, rules=secrets.RULES[:3]).collect()}
    assert rows == {1: 2, 2: 2, 3: 0, 4: 1, 5: 0, 9: 2, 10: 1}
    scans = Counter(len(r["rules"]) for r in spark.read.parquet(ledger).collect())
    assert scans == {2: 5, 1: 5, 3: 1}  # first scan; the third rule on old contents; all rules on the new one


def test_secrets_of_odd_rows(odd_documents, scratch_dir):
    found = secrets.scan(odd_documents, f"{scratch_dir}/l")
    assert found.count() == 9 and sorted(found.columns) == ["blob", "doc_id", "score", "secrets", "text"]
    assert secrets.scan(odd_documents.limit(0), f"{scratch_dir}/m").count() == 0


def test_archive_round_trip(spark, scratch_dir):
    long = "<p>same</p>" * 20
    pages = [(3, "http://a", long), (1, "http://b\r\nX: y", long), (2, None, "short"), (4, "http://d", "short"), (5, "u", None), (None, "v", long)]
    warc.store(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch_dir}/w")
    rows = {r["id"]: r for r in warc.restore(spark, f"{scratch_dir}/w").collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in rows.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None), None: ("revisit", 1),
    }
    for page_id, _, html in pages:
        row, payload = rows[page_id], (html or "").encode()
        assert bytes(row["payload"]) == payload and row["payload_digest"] == hashlib.sha256(payload).hexdigest()
        header, _, block = bytes(row["record"]).partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", header)[1])
        assert header.startswith(b"WARC/1.1\r\n") and block[size:] == b"\r\n\r\n" and len(block) == size + 4
        assert block[:size].endswith(payload if row["record_type"] == "response" else b"\r\n\r\n")
    assert spark.read.parquet(f"{scratch_dir}/w/payloads").count() == 3


def test_line_rules(spark, odd_documents):
    good = "\n".join(f"Line{i} tells a{i} small{i} story{i} about{i} people{i}, and it ends{i}." for i in range(8))
    menu = "\n".join(["Home | News | Sport | Contact."] * 3 + ["We use cookies on this site."])
    texts = [(1, good), (2, f"{good}\n{menu}"), (3, menu * 9), (4, "word word word " * 30 + "."), (5, "short text.")]
    rows = {r["doc_id"]: r for r in line_rules.cleaned(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert {i: r["kept"] for i, r in rows.items()} == {1: True, 2: True, 3: False, 4: False, 5: False}
    assert rows[2]["clean_text"] == good and rows[2]["n_dup_lines"] == 2 and rows[2]["n_symbols"] == 9
    assert rows[4]["n_repeat_words"] == 90 and rows[4]["base_failed"]
    odd = line_rules.cleaned(odd_documents).collect()
    assert len(odd) == 9 and all(r["n_words"] == 0 and not r["kept"] for r in odd if r["doc_id"] in (3, 4, 5))


def test_lattice_sums_all_segmentations():
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    logs = np.log(np.random.default_rng(1).dirichlet(np.ones(library.get_piece_size())))
    lattice = lattice_lm.Lattice(MODEL, logs)

    def total(text):
        return 1.0 if not text else sum(math.exp(lattice.pieces[text[:i]]) * total(text[i:]) for i in range(1, len(text) + 1) if text[:i] in lattice.pieces)

    for word in ("the", "stone", "nation"):
        assert lattice.word(word) == pytest.approx(math.log(total("▁" + word)))
    assert math.isfinite(lattice.word("漢\U0001f600"))


def test_likelihood_counts(spark, odd_documents):
    docs = spark.createDataFrame([(1, "The cat"), (2, "the dog the"), (3, "a cat\x85"), (4, None)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in lattice_lm.likelihood(docs, F.col("doc_id") < 3, MODEL).collect()}
    assert {i: (r["n_tokens"], r["n_known"], r["train_tokens"]) for i, r in rows.items()} == {1: (3, 3, 7), 2: (4, 4, 7), 3: (3, 1, 7), 4: (1, 1, 7)}
    # Training tokens: 3 x the, 2 ends, cat, dog; four distinct ones.
    assert rows[1]["base_score"] == pytest.approx(math.log10(4 / 12) + math.log10(2 / 12) + math.log10(3 / 12))
    assert lattice_lm.likelihood(odd_documents, F.lit(True), MODEL).count() == 9
    assert lattice_lm.likelihood(odd_documents, F.lit(False), MODEL).where("isnan(score) or score is null").count() == 0
    assert lattice_lm.likelihood(odd_documents.limit(0), F.lit(True), MODEL).count() == 0


def _labelled(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    return docs, spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")


@pytest.mark.parametrize(("job", "label", "least_recall"), [(toxicity.document_toxicity, "toxic", 0.7), (text_quality.document_quality, "quality", 0.97)])
def test_classifiers_on_held_out_labels(spark, data_dir, job, label, least_recall):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = job(spark, f"{data_dir}/sf0.1").where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    right = Counter((r[0], r[1]) for r in rows)
    assert right[1, 1] / (right[1, 1] + right[0, 1]) >= least_recall
    assert right[1, 1] / (right[1, 1] + right[1, 0]) >= 0.97


def test_classifiers_on_odd_rows(spark, odd_documents):
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, None), (3, None, 1), (None, 1, 1), (1, 1, 0)], "doc_id long, toxic int, quality int")
    for scores in (toxicity.toxicity(odd_documents, labels), toxicity.toxicity(odd_documents, labels.limit(0)), text_quality.quality(odd_documents, labels)):
        values = [r["score"] for r in scores.collect()]
        assert len(values) == 9 and all(0 <= v <= 1 for v in values)


def test_network_gradients():
    """Backpropagation against finite differences."""
    draw = np.random.default_rng(0)
    model = page_text.BlockLabeller(5, hidden=3)
    model.weights = {k: draw.normal(0, 0.5, w.shape) for k, w in model.weights.items()}
    x, mask = page_text._padded([draw.normal(size=(4, 5)), draw.normal(size=(2, 5))])
    labels = (draw.random(mask.shape) > 0.5).astype(float) * mask
    gradients, _ = model.gradients(x, mask, labels)
    for name, weight in model.weights.items():
        at = tuple(draw.integers(0, n) for n in weight.shape)
        losses = []
        for step in (1e-3, -2e-3):
            weight[at] += step
            losses.append(model.gradients(x, mask, labels)[1])
        assert gradients[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-3, rel=0.02, abs=1e-4), name


def test_blocks_of_a_page():
    page = "<title>t</title><script>'</p>'</script><nav><a href='x>y'>Home</a></nav><p class=lead>a&amp;b <b>c</b>d<br>e<p>f\n g<!-- > --></div>h"
    found = page_text.blocks(page)
    assert [(b.text, b.path[0], b.linked > 0) for b in found] == [("Home", "nav", True), ("a&b cd e", "p", False), ("f g", "p", False), ("h", "p", False)]


def test_page_text(spark):
    model = page_text.default_labeller()
    wrong = 0
    for page, article in page_text.sample_layouts(200, seed=77):
        found = page_text.blocks(page)
        wrong += (model.label([page_text.features(found)])[0] != [b.text in set(article) for b in found]).any()
    assert wrong <= 16
    page = "<body><nav><ul><li><a href='/'>Home</a></li></ul></nav><article><h1>A title</h1><p>Some text of it.</p></article><footer>&copy; me</footer></body>"
    rows = page_text.main_texts(spark.createDataFrame([(1, "u", page), (2, None, None), (3, "w", "")], "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in rows.collect()} == {1: "A title Some text of it.", 2: "", 3: ""}
