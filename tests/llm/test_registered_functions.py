"""The functions that read a corpus folder, over a small one with odd rows: digests, columns, ledgers and the whole pipeline."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelspark.llm import lattice_lm, line_rules, near_dedup, page_text, secrets, warc


@pytest.fixture()
def corpus(spark, scratch_dir, odd_documents, data_dir):
    """Odd rows beside given ones; the secret is made up."""
    given = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    odd = odd_documents.select(F.col("doc_id") + 10**6, "text").union(spark.createDataFrame([(10**7, "é token = 'made2up3secret' end")], given.select("doc_id", "text").schema))
    given.unionByName(odd.toDF("doc_id", "text"), allowMissingColumns=True).write.parquet(f"{scratch_dir}/documents.parquet")
    for table in ("labels", "benchmark", "pages"):
        spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").write.parquet(f"{scratch_dir}/{table}.parquet")
    return scratch_dir


def texts_of(spark, corpus):
    return [(r["doc_id"], r["text"] or "") for r in spark.read.parquet(f"{corpus}/documents.parquet").collect()]


def test_secrets_and_their_ledger(spark, corpus):
    first = sorted(map(str, secrets.document_secrets(spark, corpus).collect()))
    ledger = f"{secrets.job_root(spark, corpus, 'secret_scan')}/ledger"
    scanned = spark.read.parquet(ledger).count()
    assert sorted(map(str, secrets.document_secrets(spark, corpus).collect())) == first
    assert spark.read.parquet(ledger).count() == scanned == len({t for _, t in texts_of(spark, corpus)})
    [row] = [r for r in secrets.document_secrets(spark, corpus).collect() if r["doc_id"] == 10**7]
    assert (row["n_assign"], row["spans"]) == (1, "assign:2:25") and row["base_sha256"] == hashlib.sha256(b"assign:2:25").hexdigest()


def test_archive_measures_rebuilt_records(spark, corpus):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{corpus}/pages.parquet").collect()}
    first = {}
    for page, html in sorted(pages.items()):
        first.setdefault(html, page)
    for r in warc.page_archive(spark, corpus).collect():
        html = pages[r["page_id"]]
        revisit = len(html) >= 100 and first[html] != r["page_id"]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(html), hashlib.sha256(html).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", first[html]) if revisit else ("response", None))
        assert r["record_bytes"] > (0 if revisit else len(html))


def test_counts_of_words_and_lines(spark, corpus):
    texts = dict(t for t in texts_of(spark, corpus) if t[0] is not None)
    rows = [r for r in line_rules.document_line_quality(spark, corpus).collect() if r["doc_id"] in texts]
    for r in rows:
        words = re.findall(r"[^ \t-\r]+", texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
    scores = [r for r in lattice_lm.document_likelihood(spark, corpus).collect() if r["doc_id"] in texts]
    assert len(scores) == len(rows)
    for r in scores:
        assert r["n_tokens"] == len(re.findall(r"[^ \t-\r]+", texts[r["doc_id"]])) + 1 and r["score"] < 0


def test_page_texts(spark, corpus):
    rows = page_text.page_texts(spark, corpus).collect()
    assert len(rows) == spark.read.parquet(f"{corpus}/pages.parquet").count()
    assert all(r["n_chars"] == len(r["text"]) and "<p>" not in r["text"] for r in rows)


def test_pipeline_keeps_one_document_of_each_class(spark, corpus):
    tokens = corpus_pipeline.run(spark, corpus)
    kept = [r["doc_id"] for r in tokens.collect()]
    classes = {r["doc_id"]: r["class_id"] for r in near_dedup.document_near_duplicates(spark, corpus).collect()}
    found = [classes[d] for d in kept if d is not None]
    assert len(found) == len(set(found)) and 0.5 * len(set(classes.values())) < len(found)
    masked = [r["decoded"] for r in tokens.where(f"doc_id = {10**7}").collect()]
    assert masked == ["é [SECRET]' end"]
