"""Quality scores from text statistics: a regularised quadratic discriminant.

Each text becomes a few statistics (shares of capitals, marks and digits, repetition of
words and lines, word and line lengths), transformed so that a class is roughly normal.
The fit takes each class's mean and covariance from sums that Spark adds up over all
labelled texts, shrinks the covariances towards their diagonal and towards the pooled
one, and factors them once.  A score is the difference of the two log densities, by
Mahalanobis distances through the Cholesky factors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.text_arrays import SLICE_ROWS, Words, byte_table, text_slices
from panelspark.llm.toxicity import fold, with_verdict
from panelspark.sources.store import written
from panelspark.sources.tables import read_table

POOLED_SHARE = 0.1
DIAGONAL_SHARE = 0.1
MIN_VARIANCE = 1e-2  # of a transformed statistic; keeps a constant one from deciding alone

_CAPITALS = byte_table([(0x41, 0x5A)])
_SMALL = byte_table([(0x61, 0x7A)])
_DIGITS = byte_table([(0x30, 0x39)])
_MARKS = byte_table([(0x21, 0x2B), (0x2F, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E)])
_ENDS = byte_table([(0x21, 0x21), (0x2E, 0x2E), (0x3F, 0x3F)])
_LINE = byte_table([(0x0A, 0x0A)])
_ROW_BITS = np.uint64(SLICE_ROWS.bit_length() - 1)

STATISTICS = ("capitals", "digits", "marks", "ends", "word_length", "repeats", "distinct", "line_length")


def text_statistics(column: pa.Array) -> np.ndarray:
    """A row of transformed statistics for each text.

    Shares are smoothed by a few words, so short texts lie near the middle, and then
    put on a log scale.
    """
    out = np.zeros((len(column), len(STATISTICS)))
    for at, end, data, bounds in text_slices(column):
        words = Words(data, bounds)
        n_texts = end - at
        n = words.count.astype(float)

        def held(table):
            sums = np.zeros(len(data) + 1, np.int64)
            np.cumsum(table[data], out=sums[1:])
            return np.diff(sums[bounds]).astype(float)

        same = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
        repeats = np.bincount(words.text[1:][same], minlength=n_texts)
        keys = np.sort((words.hash >> _ROW_BITS) | (words.text.astype(np.uint64) << (np.uint64(64) - _ROW_BITS)))
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        distinct = np.bincount((keys[new] >> (np.uint64(64) - _ROW_BITS)).astype(np.int64), minlength=n_texts)
        letters = held(_SMALL)
        capitals = held(_CAPITALS)
        length = np.bincount(words.text, words.end - words.start, minlength=n_texts)
        out[at:end] = np.stack(
            [
                np.log((capitals + 2) / (letters + capitals + 60)),
                np.log((held(_DIGITS) + 5) / (n + 50)),
                np.log((held(_MARKS) + 2) / (n + 20)),
                np.log((held(_ENDS) + 2) / (n + 20)),
                np.log((length + 100) / (n + 20)),
                np.log((repeats + 2) / (n + 20)),
                np.log((distinct + 10) / (n + 10)) / np.log(n + 20),
                np.log((n + 20) / (held(_LINE) + 2)) / 4,
            ],
            axis=1,
        )
    return out


class Discriminant:
    """Two normal densities, kept as means and Cholesky factors of the inverse covariances' inputs."""

    def __init__(self, counts: np.ndarray, sums: np.ndarray, products: np.ndarray):
        """``counts`` of both classes, ``sums`` of their statistics and of the statistics' ``products``."""
        self.prior = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        self.fitted = bool((counts > 1).all())
        if not self.fitted:
            return
        self.means = sums / counts[:, None]
        covariances = products / counts[:, None, None] - self.means[:, :, None] * self.means[:, None, :]
        pooled = np.tensordot(counts / counts.sum(), covariances, 1)
        self.factors, self.log_widths = [], []
        for covariance in covariances:
            mixed = (1 - POOLED_SHARE) * covariance + POOLED_SHARE * pooled
            mixed = (1 - DIAGONAL_SHARE) * mixed + DIAGONAL_SHARE * np.diag(np.diag(mixed)) + MIN_VARIANCE * np.eye(len(mixed))
            factor = np.linalg.cholesky(mixed)
            self.factors.append(np.linalg.inv(factor))
            self.log_widths.append(np.log(np.diag(factor)).sum())

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """The chance that each row is of class 1; that class's share if one class had no rows to learn from."""
        margin = np.full(len(statistics), self.prior)
        if self.fitted:
            for sign, mean, factor, width in zip((-1, 1), self.means, self.factors, self.log_widths, strict=True):
                apart = (statistics - mean) @ factor.T
                margin += sign * (-0.5 * (apart**2).sum(axis=1) - width)
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def _statistics_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = text_statistics(batch.column(1)).T
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["_id", *STATISTICS])


def fit_discriminant(rows: DataFrame) -> Discriminant:
    """Fit on rows of the statistics and a 0/1 ``_label``: one aggregation over all of them."""
    k = len(STATISTICS)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    sums = [F.sum(s) for s in STATISTICS] + [F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])) for i, j in pairs]
    counts, means, products = np.zeros(2), np.zeros((2, k)), np.zeros((2, k, k))
    for row in rows.groupBy("_label").agg(F.count("*"), *sums).collect():
        label, values = row[0], row[2:]
        counts[label], means[label] = row[1], values[:k]
        for (i, j), value in zip(pairs, values[k:], strict=True):
            products[label, i, j] = products[label, j, i] = value
    return Discriminant(counts, means, products)


def quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label: str = "quality") -> DataFrame:
    """Each row's id with ``score``, the chance that its text is good.

    ``labels`` holds ids and 0/1 labels to learn from; others and nulls are ignored.
    Null texts count as empty.  Repeated and missing ids are kept as they are.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    columns = ", ".join(f"{s} double" for s in STATISTICS)
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    statistics = written(texts.mapInArrow(_statistics_batches, f"_id {id_type}, {columns}"))
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(id_column).alias("_id"), F.col(label).cast("int").alias("_label"))
    model = fit_discriminant(statistics.join(known, "_id"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns[1:]], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(rows))], ["_id", "_score"])

    return statistics.mapInArrow(score, f"_id {id_type}, _score double").toDF(id_column, "score")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of all documents: doc_id, held_out, score, predicted; learned from three of four folds of labels."""
    held_out = fold("doc_id", 4) == 2
    labels = read_table(spark, source_dir, "labels").where(~held_out)
    return with_verdict(quality(read_table(spark, source_dir, "documents"), labels), held_out)
