"""Spelling variants: words that differ by one letter from a far more frequent word.

Two words that differ by one inserted, deleted or replaced letter agree before and
after it.  So every word is filed under what is left of it when a gap of ``GAP`` letters
is left out, for each place of the gap, and only words filed alike can differ inside the
gap.  What a gap can hold bounds the words filed under one key, however large the
vocabulary is.

The filed words are compared in dense tiles: blocks of sorted rows meet themselves and
the blocks that follow while they share keys.  Padded matrices of code points, one of
the words and one of the words reversed, give the common prefix and suffix of each pair;
together they reach the longer word's length less one exactly if one edit is enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.sources.store import written

LETTERS = "A-Za-zÀ-ÿ"
GAP = 2
BLOCK = 64  # rows on each side of a tile
TILE_ROWS = 1 << 15  # rows compared at once; more only if one key has more
MIN_LENGTH = 6
MIN_COUNT = 5
FORM_RATIO = 5  # how many times more frequent a word's form must be


def words(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every word of every text, one row each: ``id_column`` and ``word``, a longest run of letters, A-Z in lower case."""
    upper = "".join(map(chr, range(0x41, 0x5B)))
    runs = F.regexp_extract_all(F.translate(text_column, upper, upper.lower()), F.lit(f"([{LETTERS}]+)"), F.lit(1))
    return docs.select(id_column, F.explode(runs).alias("word"))


def _filed(counts: DataFrame) -> DataFrame:
    """Each word once for every gap: in its own length's files, and as the longer one in those of words one letter shorter."""
    files = f"""
        SELECT xxhash64(base, gap, left(word, gap), right(word, greatest(base - gap - {GAP}, 0))) AS key, base, gap, word, n
        FROM {{counts}}
        LATERAL VIEW explode(array(length(word), length(word) - 1)) AS base
        LATERAL VIEW explode(sequence(0, base, {GAP})) AS gap
        WHERE base >= {MIN_LENGTH}
    """
    return counts.sparkSession.sql(files, counts=counts)


def _code_points(words: list[str]) -> np.ndarray:
    return np.array(words, dtype=str).view(np.uint32).reshape(len(words), -1)


def _tiles(key: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows with equal keys, first row before second; ``key`` is sorted into runs."""
    n = len(key)
    runs = np.cumsum(np.r_[True, key[1:] != key[:-1]])
    padded = np.concatenate([runs, -np.arange(1, -n % BLOCK + 1)]).reshape(-1, BLOCK)
    blocks = np.arange(len(padded))
    for shift in range(len(padded)):
        blocks = blocks[blocks + shift < len(padded)]
        blocks = blocks[padded[blocks, -1] == padded[blocks + shift, 0]] if shift else blocks
        if not len(blocks):
            return
        for part in np.array_split(blocks, -(-len(blocks) // 256)):
            tile, a, b = np.nonzero(padded[part][:, :, None] == padded[part + shift][:, None, :])
            first, second = part[tile] * BLOCK + a, (part[tile] + shift) * BLOCK + b
            ahead = (first < second) & (second < n)
            yield first[ahead], second[ahead]


def _neighbours(rows: pa.Table) -> pa.RecordBatch:
    """For each word with neighbours among ``rows``: how many, and the most frequent of them."""
    texts = rows["word"].to_pylist()
    key, base, gap, count = (rows[c].to_numpy() for c in ("key", "base", "gap", "n"))
    forward, backward = _code_points(texts), _code_points([t[::-1] for t in texts])
    size = np.array([len(t) for t in texts])
    found = []
    for a, b in _tiles(key):
        prefix = (forward[a] != forward[b]).argmax(axis=1)
        suffix = (backward[a] != backward[b]).argmax(axis=1)
        near = prefix + suffix >= np.maximum(size[a], size[b]) - 1
        # A pair meets under several gaps: count it where the first difference lies, in the shorter word's files.
        near &= (np.minimum(size[a], size[b]) == base[a]) & (prefix >= gap[a]) & (prefix < gap[a] + GAP)
        found += [np.stack([a[near], b[near]]), np.stack([b[near], a[near]])]
    word, other = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    order = np.argsort(np.array(texts, dtype=str), kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    by_word = np.lexsort([place[other], -count[other], word])
    word, other = word[by_word], other[by_word]
    first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]]) if len(word) else np.zeros(0, np.int64)
    n_near = np.diff(np.r_[first, len(word)])
    taken = rows["word"].combine_chunks()
    return pa.RecordBatch.from_arrays(
        [taken.take(pa.array(word[first])), pa.array(n_near, pa.int64()), pa.array(count[other[first]], pa.int64()), taken.take(pa.array(other[first]))],
        ["word", "n_near", "form_n", "form"],
    )


def _neighbour_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare rows sorted by key; the last key's rows wait for the next batch, which may hold more of them."""
    waiting: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        waiting.append(batch)
        rows += len(batch)
        if rows < TILE_ROWS or waiting[0]["key"][0] == batch["key"][-1]:
            continue
        table = pa.Table.from_batches(waiting)
        whole = int(np.flatnonzero(table["key"].to_numpy() != batch["key"][-1].as_py())[-1]) + 1
        yield _neighbours(table.slice(0, whole))
        waiting = table.slice(whole).to_batches()
        rows = len(table) - whole
    if rows:
        yield _neighbours(pa.Table.from_batches(waiting))


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """Follow ``word`` to ``root``, the last form.  Each form is at least ``FORM_RATIO`` times as frequent, so the way is short."""
    roots = forms.select("word", F.col("form").alias("root"))
    steps, reach = 1, MIN_COUNT * FORM_RATIO
    while reach * FORM_RATIO**steps <= most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root")))
        steps *= 2
    return roots


def spelling_variants(words: DataFrame, word_column: str = "word") -> DataFrame:
    """Group spelling variants among ``words``, a table with one row for each occurrence of a word.

    Takes words of at least six letters that occur at least five times.  Returns for each
    ``word``: its occurrences ``n``; ``n_near``, how many other words differ from it by
    exactly one inserted, deleted or replaced letter; ``form``, the most frequent of these
    (of equals the first in code-point order) if it is at least five times as frequent,
    and its ``form_n``; and ``root``, reached by going from form to form, or the word itself.

    Null words don't count.  Other columns are not read.  No words give no rows.
    """
    long_enough = words.select(F.col(word_column).alias("word")).where(F.length("word") >= MIN_LENGTH)
    counts = written(long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT))
    filed = _filed(counts).repartition("key").sortWithinPartitions("key")
    partly = filed.mapInArrow(_neighbour_batches, "word string, n_near bigint, form_n bigint, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("_best")
    near = partly.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    enough = -F.col("_best.less") >= FORM_RATIO * F.col("n")
    known = written(
        counts.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(enough, F.col("_best.form")).alias("form"),
            F.when(enough, -F.col("_best.less")).alias("form_n"),
        )
    )
    most = counts.agg(F.max("n")).first()[0] or 0
    roots = _roots(known.where("form is not null"), most)
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
