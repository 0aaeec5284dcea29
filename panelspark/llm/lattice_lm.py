"""Document likelihood under a subword model, summed over every segmentation.

The pieces of an existing tokenizer get probabilities from their frequency in the
training documents.  A word's probability is then the sum over all ways to build it from
pieces, found by a forward recursion in log space, and a document's (``score``) is the
product over its words and its end.

Two models of whole words stand beside it.  ``base_score`` is a word unigram model with
add-one smoothing.  ``word_score`` smooths a word's training frequency towards its lattice
probability, with the weight of one occurrence per distinct word; it forecasts texts
better where they use the words of the training documents.

Words are scored once for the whole corpus, not once per occurrence:

1. One pass counts the words of all documents.
2. The distinct words give the piece frequencies, and then each gets its probability.
3. Documents are dealt into blocks of bounded size.  A block sends out its distinct
   words, gets their scores back, and adds them up for each of its documents.

So a frequent word crosses the network once per block, no task holds the whole
vocabulary, and no count is cut off or estimated.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.text_arrays import LOWER, Words, text_slices
from panelspark.llm.toxicity import fold
from panelspark.sources.store import written
from panelspark.sources.tables import read_table

BLOCK_TOKENS = 1_500_000
SPACE = "▁"
END = ""  # no word is empty, so this stands for the end of a document


def _distinct_words(column: pa.Array, weights: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words in lower case, their hashes, occurrences and occurrences in texts of weight 1."""
    hashes, totals, weighted, words_of = [np.zeros(0, np.uint64)], [np.zeros(0)], [np.zeros(0)], []
    for at, _, data, bounds in text_slices(column):
        words = Words(data, bounds)
        found, first, where = np.unique(words.hash, return_index=True, return_inverse=True)
        lower = LOWER[data].tobytes()
        words_of += [lower[a:b] for a, b in zip(words.start[first].tolist(), words.end[first].tolist(), strict=True)]
        hashes.append(found)
        totals.append(np.bincount(where, minlength=len(found)))
        weighted.append(np.bincount(where, weights[at + words.text], minlength=len(found)))
    found, first, where = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    total = np.bincount(where, np.concatenate(totals), minlength=len(found)).astype(np.int64)
    weighted_total = np.bincount(where, np.concatenate(weighted), minlength=len(found)).astype(np.int64)
    return [words_of[i] for i in first.tolist()], found, total, weighted_total


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        train = batch.column(1).to_numpy(zero_copy_only=False).astype(float)
        words, _, total, known = _distinct_words(batch.column(0), train)
        words.append(END.encode())
        total, known = np.append(total, len(batch)), np.append(known, int(train.sum()))
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(total), pa.array(known)], ["word", "total", "known"])


@lru_cache(maxsize=1)
def _library(model_file: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def _piece_batches(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    library = _library(model_file)
    counts = np.zeros(library.get_piece_size())
    for batch in batches:
        ids = library.encode(batch.column(0).to_pylist(), num_threads=1)
        lengths = [len(i) for i in ids]
        flat = np.fromiter((i for word in ids for i in word), np.int64, sum(lengths))
        counts += np.bincount(flat, np.repeat(batch.column(1).to_numpy(), lengths), minlength=len(counts))
    held = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["piece", "n"])


class Lattice:
    """Piece log probabilities and the sum over a word's segmentations."""

    def __init__(self, model_file: str, log_probabilities: np.ndarray):
        library = _library(model_file)
        n = library.get_piece_size()
        self.bytes = {int(library.id_to_piece(i)[1:-1], 16): log_probabilities[i].item() for i in range(n) if library.is_byte(i)}
        self.unknown = log_probabilities[library.unk_id()].item()
        plain = (i for i in range(n) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i)))
        self.pieces = {library.id_to_piece(i): log_probabilities[i].item() for i in plain}
        self.longest = max(map(len, self.pieces), default=1)

    def word(self, word: str) -> float:
        """The natural log of the word's probability."""
        text, pieces, longest = SPACE + word, self.pieces, self.longest
        forward = [0.0]
        for end in range(1, len(text) + 1):
            ways = []
            for start in range(max(0, end - longest), end):
                weight = pieces.get(text[start:end])
                if weight is not None:
                    ways.append(forward[start] + weight)
            char = text[end - 1]
            if char not in pieces:  # such a character can only be spelled out in bytes
                ways.append(forward[end - 1] + (sum(self.bytes[b] for b in char.encode()) if self.bytes else self.unknown))
            best = max(ways)
            forward.append(best + math.log(sum([math.exp(w - best) for w in ways])) if len(ways) > 1 else best)
        return forward[-1]


def smoothed(known: np.ndarray, lattice: np.ndarray, n_train: int, n_distinct: int) -> np.ndarray:
    """Log probabilities from training counts, backed by the lattice's for words seen rarely or never."""
    if not n_train:
        return lattice
    with np.errstate(divide="ignore"):
        seen = np.log(known.astype(float))
    return np.logaddexp(seen, math.log(n_distinct) + lattice) - math.log(n_train + n_distinct)


def _word_score_batches(
    batches: Iterator[pa.RecordBatch], model_file: str, log_probabilities: np.ndarray, end: float, n_train: int, n_distinct: int
) -> Iterator[pa.RecordBatch]:
    lattice = Lattice(model_file, log_probabilities)
    for batch in batches:
        scores = np.array([lattice.word(w) if w != END else end for w in batch.column(0).to_pylist()], float)
        whole = smoothed(batch.column(1).to_numpy(), scores, n_train, n_distinct)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(whole), pa.array(scores)], ["word", "known", "score", "lattice"])


def _block_words(table: pa.Table) -> pa.Table:
    texts = table["text"].combine_chunks()
    words, hashes, _, _ = _distinct_words(texts, np.zeros(len(texts)))
    block = pa.array(np.full(len(words), table["block"][0].as_py(), np.int64))
    return pa.table([block, pa.array(words, pa.binary()).cast(pa.string()), pa.array(hashes.view(np.int64))], ["block", "word", "hash"])


def _block_scores(docs: pa.Table, words: pa.Table, base: float, end_known: int, end_scores: tuple[float, float], id_type: pa.DataType) -> pa.Table:
    hashes = words["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    hashes = hashes[order]
    known, score, lattice = (words[c].to_numpy()[order] for c in ("known", "score", "lattice"))
    word_base = np.log10(known + 1.0) - base
    columns = [[], [], [], [], []]
    for at, end, data, bounds in text_slices(docs["text"].combine_chunks()) if len(docs) else ():
        found = Words(data, bounds)
        place = np.searchsorted(hashes, found.hash)
        values = (np.ones(len(place)), known[place] > 0, word_base[place], score[place], lattice[place])
        for column, value in zip(columns, values, strict=True):
            column.append(np.bincount(found.text, value, minlength=end - at))
    n, n_known, base_score, total, lattice_total = (np.concatenate(c or [np.zeros(0)]) for c in columns)
    return pa.table(
        [
            docs["id"].combine_chunks().cast(id_type) if len(docs) else pa.array([], id_type),
            pa.array((n + 1).astype(np.int64)),
            pa.array((n_known + (end_known > 0)).astype(np.int64)),
            pa.array(base_score + math.log10(end_known + 1) - base),
            pa.array((total + end_scores[0]) / math.log(10)),
            pa.array((lattice_total + end_scores[1]) / math.log(10)),
        ],
        ["id", "n_tokens", "n_known", "base_score", "word_score", "score"],
    )


def likelihood(docs: DataFrame, training: Column, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id with its token counts and log10 probabilities.

    ``training`` says which rows to learn from (null: not).  Result: ``n_tokens`` (words and one
    end), ``n_known`` (tokens that occur in training rows), ``train_tokens``, ``base_score`` (the
    word unigram baseline), ``score`` (the sum over segmentations) and ``word_score``.  ASCII letters count in lower case; null texts are
    empty and have only their end.  Repeated and missing ids are kept as they are.
    """
    rows = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("train")
    )
    counted = rows.select("text", "train").mapInArrow(_count_batches, "word string, total bigint, known bigint")
    counts = written(counted.groupBy("word").agg(F.sum("total").alias("total"), F.sum("known").alias("known")))
    size = counts.agg(F.sum("known"), F.count_if(F.col("known") > 0), F.sum("total"), F.sum(F.when(F.col("word") == END, F.col("known")))).first()
    n_train, n_distinct, n_all, n_ends = (int(x or 0) for x in size)

    taught = counts.where((F.col("known") > 0) & (F.col("word") != END)).select("word", "known")
    pieces = taught.mapInArrow(lambda b: _piece_batches(b, model_file), "piece bigint, n double").groupBy("piece").agg(F.sum("n"))
    frequencies = np.ones(_library(model_file).get_piece_size())  # one more than seen, so no text is impossible
    for piece, n in pieces.collect():
        frequencies[piece] += n
    whole = math.log(frequencies.sum() + n_ends + 1)
    logs, end_score = np.log(frequencies) - whole, math.log(n_ends + 1) - whole

    scored = counts.select("word", "known").mapInArrow(
        lambda b: _word_score_batches(b, model_file, logs, end_score, n_train, n_distinct), "word string, known bigint, score double, lattice double"
    )
    end_scores = (smoothed(np.array([n_ends]), np.array([end_score]), n_train, n_distinct).item(), end_score)
    n_blocks = max(1, math.ceil(n_all / BLOCK_TOKENS))
    blocks = rows.select(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)).alias("block"), "id", "text").repartition(n_blocks, "block")
    words = blocks.groupBy("block").applyInArrow(_block_words, "block bigint, word string, hash bigint")
    known = words.join(scored, "word").select("block", "hash", "known", "score", "lattice")

    base = math.log10(n_train + n_distinct + 1)
    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"id {id_type}, n_tokens bigint, n_known bigint, base_score double, word_score double, score double"
    arrow_type = docs.select(id_column).limit(0).toArrow().schema.field(0).type

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        return _block_scores(left, right, base, n_ends, end_scores, arrow_type)

    result = blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(score, schema)
    return result.select(F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(n_train).cast("bigint").alias("train_tokens"), "base_score", "score", "word_score")


def document_likelihood(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Likelihood of all documents, learned from six of seven folds; ``held_out`` marks the seventh.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """
    held_out = fold("doc_id", 7) == 2
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = likelihood(read_table(spark, source_dir, "documents"), ~held_out, model_file)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "word_score")
