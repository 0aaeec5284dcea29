"""Benchmark decontamination by winnowing: find benchmark passages in training documents.

A document is contaminated where it repeats ten consecutive words of a
benchmark item (or all words of a shorter item).  Both sides are reduced to
fingerprints: of every ten words, the least of the six hashes of five-word runs.
Ten shared words hold the same six runs, so both sides choose the same
fingerprint, and no shared passage of that length can be missed.

1. The benchmark's windows are hashed with their fingerprints, and one bitmap of
   fixed size notes which hashes occur at all.
2. One pass over the documents computes their fingerprints and drops those that
   the bitmap rules out.  Around the rest, the pass extends to the full ten-word
   windows and keeps those that may occur, as a few numbers per document.
3. These windows join the benchmark's windows by fingerprint and 128-bit hash, and
   each document gets its hit words and items.

Only step 3 shuffles, and only suspected windows: never texts, and nothing for
a clean document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.text_arrays import LETTERS_DIGITS, Words, mix, text_slices
from panelspark.sources.store import written
from panelspark.sources.tables import read_table

WINDOW_WORDS = 10
RUN_WORDS = 5
SLOT_BITS = 24  # the bitmap has 2**24 bits (2 MB) for any benchmark

_WINDOW = "_size int, _print bigint, _low bigint, _high bigint"


def _window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word, fingerprint and two independent hashes of every window of ``size`` words inside one text."""
    low, at = words.runs(size)
    high = _second_hash(words, at, size)
    if size < WINDOW_WORDS:
        return at, low, low, high
    runs = np.full(len(words.hash), np.uint64(2**64 - 1))
    hashes, first = words.runs(RUN_WORDS)
    runs[first] = hashes
    least = runs[at]
    for i in range(1, size - RUN_WORDS + 1):
        np.minimum(least, runs[at + i], out=least)
    return at, least, low, high


def _second_hash(words: Words, at: np.ndarray, size: int) -> np.ndarray:
    """A hash of the windows that start at the given words, independent of ``Words.runs``."""
    out = np.zeros(len(at), np.uint64)
    for i in range(size):
        out = mix(out ^ words.hash[at + i])
    return out


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _benchmark_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, _, data, bounds in text_slices(batch.column(1)):
            words = Words(data, bounds, LETTERS_DIGITS)
            sizes = np.minimum(words.count, WINDOW_WORDS)
            for size in np.unique(sizes[sizes > 0]):
                first, least, low, high = _window_hashes(words, int(size))
                own = np.flatnonzero(sizes[words.text[first]] == size)
                ids = batch.column(0).take(pa.array(words.text[first[own]] + at))
                hashes = [pa.array(x[own].view(np.int64)) for x in (least, low, high)]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.full(len(own), size, np.int32)), *hashes], ["_item", "_size", "_print", "_low", "_high"]
                )


def _occurring(windows: DataFrame) -> np.ndarray:
    """The bitmap of fingerprints and window hashes: a byte array of fixed size."""
    slots = windows.select(F.explode(F.array("_print", "_low")).alias("_h"))
    slot = F.shiftrightunsigned("_h", 64 - SLOT_BITS) + 1
    parts = slots.select(slot.alias("_s")).groupBy(F.bitmap_bucket_number("_s").alias("_at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("_s")).alias("_bits"))
    out = np.zeros((1 << SLOT_BITS) // 8, np.uint8)
    for row in parts.toLocalIterator():
        bits = np.frombuffer(bytes(row["_bits"]), np.uint8)
        start = (row["_at"] - 1) * len(bits)
        out[start : start + len(bits)] = bits
    return out


def _suspect_batches(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray, sizes: list[int]) -> Iterator[pa.RecordBatch]:
    def may_occur(hashes: np.ndarray) -> np.ndarray:
        slots = _slots(hashes)
        return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1

    made = TaskContext.get().partitionId() << 33
    for batch in batches:
        for at, end, data, bounds in text_slices(batch.column(1)):
            words = Words(data, bounds, LETTERS_DIGITS)
            found = []
            for size in sizes:
                if size == WINDOW_WORDS:
                    first = _near_fingerprints(words, may_occur)
                    if not len(first):
                        continue
                    first = first[may_occur(_joined(words, first, size))]
                    found.append((first, size))
                else:
                    hashes, first = words.runs(size)
                    found.append((first[may_occur(hashes)], size))
            yield _suspects(batch.column(0).slice(at, end - at), words, found, made)
            made += end - at


def _joined(words: Words, at: np.ndarray, size: int) -> np.ndarray:
    """``Words.runs`` for the given first words only."""
    joined = np.zeros(len(at), np.uint64)
    for i in range(size):
        joined = joined * np.uint64(0xD1342543DE82EF95) + words.hash[at + i]
    return mix(joined)


def _near_fingerprints(words: Words, may_occur) -> np.ndarray:
    """First words of the ten-word windows whose fingerprint may occur in the benchmark."""
    hashes, first = words.runs(RUN_WORDS)
    span = WINDOW_WORDS - RUN_WORDS + 1
    n = len(hashes) - span + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    least = np.minimum(hashes[:-1], hashes[1:])  # of 2, then of 4, then of 6 runs
    pairs = len(hashes) - 3
    four = np.minimum(least[:pairs], least[2 : pairs + 2])
    least = np.minimum(four[:n], least[4 : n + 4])
    at = np.flatnonzero(may_occur(least))
    # Runs of neighbouring texts follow each other; a window lies in one text.
    return first[at[words.text[first[at]] == words.text[first[at + span - 1]]]]


def _suspects(ids: pa.Array, words: Words, found: list[tuple[np.ndarray, int]], made: int) -> pa.RecordBatch:
    """A row for each text: its number, id, words and suspected windows."""
    n = len(ids)
    columns = []
    for first, size in found:
        if len(first):
            low = _joined(words, first, size)
            least = low
            if size == WINDOW_WORDS:
                least = np.min([_joined(words, first + i, RUN_WORDS) for i in range(size - RUN_WORDS + 1)], axis=0)
            high = _second_hash(words, first, size)
            text = words.text[first]
            columns.append((text, first - words.first[text], np.full(len(first), size), least.view(np.int64), low.view(np.int64), high.view(np.int64)))
    if columns:
        text, start, size, least, low, high = (np.concatenate(c) for c in zip(*columns, strict=True))
        order = np.argsort(text, kind="stable")
    else:
        text, start, size, least, low, high = (np.zeros(0, np.int64) for _ in range(6))
        order = text
    offsets = np.zeros(n + 1, np.int32)
    np.cumsum(np.bincount(text, minlength=n), out=offsets[1:])
    values = pa.StructArray.from_arrays(
        [pa.array(start[order].astype(np.int32)), pa.array(size[order].astype(np.int32)), *[pa.array(x[order]) for x in (least, low, high)]],
        ["_start", "_size", "_print", "_low", "_high"],
    )
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(made, made + n)), ids, pa.array(words.count.astype(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), values)],
        ["_row", "_id", "_words", "_found"],
    )


def contamination(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text"
) -> DataFrame:
    """Each document's words that repeat benchmark passages, and the items they are from.

    Result: the id, ``n_words``, ``n_hit`` (words inside a repeated window), ``items``
    (sorted ids as strings), ``contaminated``.  Words are runs of digits, ASCII letters of
    either case and non-ASCII characters.  Null and empty texts have no words and never
    match; there is a row for each input row, also for repeated or missing ids.  Items
    without id mark words but aren't listed.  Other columns are not read.
    """
    item_type = benchmark.schema[item_column].dataType.simpleString()
    id_type = docs.schema[id_column].dataType.simpleString()
    windows = written(
        benchmark.select(F.col(item_column).alias("_item"), F.col(item_text_column).alias("_text"))
        .mapInArrow(_benchmark_batches, f"_item {item_type}, {_WINDOW}")
        .distinct()
    )
    sizes = sorted(r["_size"] for r in windows.select("_size").distinct().collect())
    bitmap = _occurring(windows)
    suspects = written(
        docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).mapInArrow(
            lambda batches: _suspect_batches(batches, bitmap, sizes),
            f"_row bigint, _id {id_type}, _words bigint, _found array<struct<_start: int, _size: int, _print: bigint, _low: bigint, _high: bigint>>",
        )
    )
    found = suspects.where(F.size("_found") > 0).select("_row", F.inline("_found"))
    hits = found.join(windows, ["_size", "_print", "_low", "_high"])
    hits = hits.groupBy("_row").agg(
        F.collect_set(F.struct("_start", "_size")).alias("_spans"), F.sort_array(F.collect_set(F.col("_item").cast("string"))).alias("_items")
    )
    covered = F.aggregate(
        F.sort_array("_spans"),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, span: F.struct(
            (acc["n"] + F.greatest(F.lit(0), span["_start"] + span["_size"] - F.greatest(acc["end"], span["_start"]))).alias("n"),
            F.greatest(acc["end"], span["_start"] + span["_size"]).alias("end"),
        ),
        lambda acc: acc["n"].cast("bigint"),
    )
    hits = hits.select("_row", covered.alias("_hit"), "_items")
    suspected = suspects.where(F.size("_found") > 0).join(hits, "_row", "left")
    clean = suspects.where(F.size("_found") == 0).withColumns({"_hit": F.lit(None).cast("bigint"), "_items": F.lit(None).cast("array<string>")})
    both = suspected.select("_id", "_words", "_hit", "_items").union(clean.select("_id", "_words", "_hit", "_items"))
    n_hit = F.coalesce("_hit", F.lit(0))
    return both.select(
        F.col("_id").alias(id_column),
        F.col("_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.coalesce("_items", F.array().cast("array<string>")).alias("items"),
        (n_hit > 0).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that repeat no benchmark passage, with all their columns."""
    digest = F.md5(F.coalesce(F.col(text_column), F.lit("")))
    keyed = docs.select(digest.alias("_digest"), F.col(text_column).alias("_text"))
    bad = contamination(keyed, benchmark, "_digest", "_text").where("contaminated").select("_digest").distinct()
    return docs.join(bad, digest == bad["_digest"], "left_anti")


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages in all documents: doc_id, n_words, n_hit, n_items, items_sha256, contaminated."""
    found = contamination(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
