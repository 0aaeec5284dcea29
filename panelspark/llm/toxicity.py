"""Toxicity scores from character n-grams: a linear classifier on naive-Bayes-scaled features.

The feature of an n-gram is whether a text holds it, scaled by the log ratio of its
document frequencies in toxic and in other texts.  Logistic regression then weighs the
scaled features.  N-grams cross word ends and letters only count in lower case, so
inflected and compounded forms of a word share most of their features.

The model is fitted on a bounded sample of labelled texts (at most ``per_class`` of each
class) and is a few thousand numbers; scoring is one pass over all texts without a
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.text_arrays import BYTE_VALUES, LETTERS_DIGITS, SLICE_ROWS, base_powers, mix, text_slices
from panelspark.sources.tables import read_table

GRAM_BYTES = (5, 7)
PER_CLASS = 2_500
THRESHOLD = 0.7
MIN_TEXTS = 3  # an n-gram in fewer sampled texts is no feature
MIN_RATIO = 1.5  # nor is one whose log ratio is nearer to 0
FILTER_BITS = 22


_ROW = np.uint64(SLICE_ROWS - 1)  # the low bits of an n-gram's hash are free for a row number


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` bytes from each position on, letters in lower case and all other signs as one."""
    plain = np.where(LETTERS_DIGITS, np.arange(256), 0x20).astype(np.uint8)
    plain[0x41:0x5B] += 0x20
    plain[0x30:0x3A] = 0x20
    plain[0x80:0x9F] += 0x20  # accented capitals differ from small letters in this bit of their last byte
    up, down = base_powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[plain][data] * up[: len(data)], out=sums[1:])
    n = max(len(data) - size + 1, 0)
    return mix((sums[size:] - sums[:n]) * down[:n]) & ~_ROW if n else np.zeros(0, np.uint64)


def _owned(hits: np.ndarray, grams: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and n-gram of each distinct pair among the given positions; n-grams over the end of a text don't count."""
    owner = np.searchsorted(bounds, hits, side="right") - 1
    inside = hits + size <= bounds[owner + 1]
    pairs = np.sort(grams[hits[inside]] | owner[inside].astype(np.uint64))
    pairs = pairs[np.diff(pairs, prepend=~pairs[:1]) != 0]
    return (pairs & _ROW).astype(np.int64), pairs & ~_ROW


@dataclass(frozen=True)
class GramModel:
    """Sorted n-gram hashes with their weights, and the constant term."""

    grams: np.ndarray
    weights: np.ndarray
    constant: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """The chance that each text is toxic; empty texts have that of the constant term."""
        occurs = np.zeros(1 << FILTER_BITS, bool)
        occurs[self.grams >> np.uint64(64 - FILTER_BITS)] = True
        out = np.full(len(column), self.constant)
        for at, end, data, bounds in text_slices(column):
            for size in GRAM_BYTES:
                hashes = _gram_hashes(data, size)
                hits = np.flatnonzero(occurs[hashes >> np.uint64(64 - FILTER_BITS)])
                place = np.searchsorted(self.grams, hashes[hits])
                hits = hits[self.grams[np.minimum(place, len(self.grams) - 1)] == hashes[hits]] if len(self.grams) else hits[:0]
                owner, grams = _owned(hits, hashes, bounds, size)
                out[at:end] += np.bincount(owner, self.weights[np.searchsorted(self.grams, grams)], minlength=end - at)
        return 1 / (1 + np.exp(-np.clip(out, -500, 500)))


def fit_grams(texts: pa.Array, labels: np.ndarray, penalty: float = 1.0, steps: int = 300) -> GramModel:
    """Fit the classifier on labelled texts; without texts of both classes, every score is the share of toxic ones."""
    labels = np.asarray(labels, bool)
    n_toxic, n = int(labels.sum()), len(labels)
    prior = np.log((n_toxic + 1) / (n - n_toxic + 1))
    if not 0 < n_toxic < n:
        return GramModel(np.zeros(0, np.uint64), np.zeros(0), float(prior))
    counts = {}
    for toxic in (True, False):
        counts[toxic] = _text_counts(texts.filter(pa.array(labels == toxic)))
    grams, where = np.unique(np.concatenate([counts[True][0], counts[False][0]]), return_inverse=True)
    split = len(counts[True][0])
    toxic, other = np.zeros(len(grams)), np.zeros(len(grams))
    toxic[where[:split]], other[where[split:]] = counts[True][1], counts[False][1]
    ratio = np.log((toxic + 1) / (n_toxic + 2)) - np.log((other + 1) / (n - n_toxic + 2))
    chosen = (toxic + other >= MIN_TEXTS) & (np.abs(ratio) >= MIN_RATIO)
    grams, ratio = grams[chosen], ratio[chosen]

    rows, columns = _incidence(texts, grams)
    values = ratio[columns]
    target = labels.astype(float)
    balance = np.where(labels, n / (2 * n_toxic), n / (2 * (n - n_toxic)))
    # Accelerated gradient steps; the step size follows from the largest curvature's bound.
    mass = np.bincount(rows, values**2, minlength=n)
    rate = 1 / (0.25 * np.sum(balance * (mass + 1)) / n + penalty / n)
    weights, constant = np.zeros(len(grams)), 0.0
    ahead, ahead_constant = weights.copy(), constant
    for step in range(steps):
        margin = np.bincount(rows, values * ahead[columns], minlength=n) + ahead_constant
        error = balance * (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - target) / n
        new = ahead - rate * (np.bincount(columns, values * error[rows], minlength=len(grams)) + penalty * ahead / n)
        new_constant = ahead_constant - rate * error.sum()
        pace = step / (step + 3)
        ahead, ahead_constant = new + pace * (new - weights), new_constant + pace * (new_constant - constant)
        weights, constant = new, new_constant
    return GramModel(grams, weights * ratio, float(constant))


def _text_counts(texts: pa.Array, at_once: int = 1 << 21) -> tuple[np.ndarray, np.ndarray]:
    """How many texts hold each n-gram, for n-grams in any text."""
    grams, counts, found = np.zeros(0, np.uint64), np.zeros(0, np.int64), []

    def merge() -> tuple[np.ndarray, np.ndarray]:
        new = np.concatenate([grams, *found])
        order = np.argsort(new)
        new, number = new[order], np.concatenate([counts, np.ones(len(new) - len(grams), np.int64)])[order]
        starts = np.flatnonzero(np.diff(new, prepend=~new[:1]))
        return new[starts], np.add.reduceat(number, starts) if len(starts) else counts

    for _, _, data, bounds in text_slices(texts):
        for size in GRAM_BYTES:
            hashes = _gram_hashes(data, size)
            found.append(_owned(np.arange(len(hashes)), hashes, bounds, size)[1])
        if sum(map(len, found)) > at_once:
            grams, counts = merge()
            found.clear()
    return merge()


def _incidence(texts: pa.Array, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and feature number of each feature that a text holds."""
    rows, columns = [], []
    for at, _, data, bounds in text_slices(texts):
        for size in GRAM_BYTES:
            hashes = _gram_hashes(data, size)
            place = np.minimum(np.searchsorted(grams, hashes), max(len(grams) - 1, 0))
            hits = np.flatnonzero(grams[place] == hashes) if len(grams) else np.zeros(0, np.int64)
            owner, found = _owned(hits, hashes, bounds, size)
            rows.append(owner + at)
            columns.append(np.searchsorted(grams, found))
    return np.concatenate(rows or [np.zeros(0, np.int64)]), np.concatenate(columns or [np.zeros(0, np.int64)])


def fold(id_column: str, folds: int) -> Column:
    """A row's fold, from its id alone: CRC-32 of the id as text, modulo ``folds``."""
    return F.crc32(F.encode(F.col(id_column).cast("string"), "UTF-8")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, id_column: str, text_column: str, per_class: int) -> pa.Table:
    """Texts and 0/1 labels of at most ``per_class`` documents of each class, chosen by a hash of their ids."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(id_column).isNotNull()).select(F.col(id_column).alias("_id"), F.col(label).cast("int").alias("_label"))
    chosen = [known.where(F.col("_label") == v).orderBy(F.xxhash64("_id"), "_id").limit(per_class) for v in (0, 1)]
    texts = docs.select(F.col(id_column).alias("_id"), F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    # At most 2 * per_class ids, so the side is small at any size of the corpus.
    sample = texts.join(F.broadcast(chosen[0].union(chosen[1])), "_id").select("_id", "_text", "_label")
    return sample.toArrow().sort_by([("_id", "ascending"), ("_text", "ascending")])


def _scored_batches(batches: Iterator[pa.RecordBatch], model: GramModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(batch.column(1)))], ["_id", "_score"])


def toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label: str = "toxic", per_class: int = PER_CLASS
) -> DataFrame:
    """Each row's id with ``score``, the chance that its text is toxic.

    ``labels`` holds ids and 0/1 labels to learn from; others and nulls are ignored.
    Null texts count as empty.  Repeated and missing ids are kept as they are.
    """
    sample = labelled_sample(docs, labels, label, id_column, text_column, per_class)
    model = fit_grams(sample["_text"].combine_chunks(), sample["_label"].to_numpy())
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    return rows.mapInArrow(lambda batches: _scored_batches(batches, model), f"_id {id_type}, _score double").toDF(id_column, "score")


def with_verdict(scores: DataFrame, held_out: Column, id_column: str = "doc_id", threshold: float = THRESHOLD) -> DataFrame:
    """Scores with ``held_out`` and the 0/1 decision at the threshold."""
    return scores.select(id_column, held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, text_column: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose text isn't scored as toxic, with all their columns."""
    digest = F.md5(F.coalesce(F.col(text_column), F.lit("")))
    sample = labelled_sample(docs, labels, "toxic", "doc_id", text_column, PER_CLASS)
    model = fit_grams(sample["_text"].combine_chunks(), sample["_label"].to_numpy())
    keyed = docs.select(digest.alias("_digest"), F.col(text_column).alias("_text"))
    scored = keyed.mapInArrow(lambda batches: _scored_batches(batches, model), "_digest string, _score double")
    toxic = scored.where(F.col("_score") >= threshold).select("_digest").distinct()
    return docs.join(toxic, digest == toxic["_digest"], "left_anti")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents: doc_id, held_out, score, predicted; learned from two of three folds of labels."""
    held_out = fold("doc_id", 3) == 1
    labels = read_table(spark, source_dir, "labels").where(~held_out)
    return with_verdict(toxicity(read_table(spark, source_dir, "documents"), labels), held_out)
