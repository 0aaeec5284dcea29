"""The sentiment lexicon against a hand-worked count, and the stream's fixed model."""

import math

import pytest

from panelspark.operators import sentiment
from panelspark.streaming import jobs


def test_lexicon_counts_sentences(spark):
    # Sentences made up for the test; "Profit" repeats within one and differs in case.
    rows = [("Profit rose, profit-taking", "positive"), ("profit fell 5%", "negative"), ("été", "neutral"), ("", "neutral")]
    got = {(r["word"], r["label"]): r for r in sentiment.lexicon(spark.createDataFrame(rows, "sentence string, label string")).collect()}
    assert {w for w, _ in got} == {"profit", "rose", "taking", "fell", "été"} and len(got) == 15
    r = got["profit", "positive"]
    assert (r["n_label"], r["n_other"]) == (1, 1)
    assert r["log_odds"] == pytest.approx(math.log(1.5 / 0.5) - math.log(1.5 / 2.5))


def test_restarted_stream_keeps_its_model(spark, data_dir, scratch_dir, monkeypatch):
    source = f"{data_dir}/sf0.001"
    for query in jobs.start_phrase_labelling(spark, source, scratch_dir):
        jobs.run_to_end(query)
    labelled = spark.read.parquet(f"{scratch_dir}/labelled").count()

    def refit(*_):
        raise AssertionError("the model was fitted again")

    monkeypatch.setattr(sentiment, "train_classifier", refit)
    for query in jobs.start_phrase_labelling(spark, source, scratch_dir):
        jobs.run_to_end(query)
    assert labelled == spark.read.parquet(f"{scratch_dir}/labelled").count() > 0
