"""Encode and decode text with a merge-type piece vocabulary, as the sentencepiece library does.

A text starts as single characters.  An agenda of adjacent pairs, ordered by the
score of the piece they would make and then from left to right, is worked off
until no pair makes a piece.  Characters outside the vocabulary become their UTF-8
bytes.

Where no piece of the vocabulary continues over a space, words can't influence each
other: each worker then merges a word once and looks it up afterwards.  Every word
that enters the lookup is also encoded by the library, in batches; if the two differ,
the library's ids are used and the texts that hold the word say so.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.sources.tables import read_table

SPACE = "▁"  # stands for a space inside pieces
LOOKUP_WORDS = 400_000  # words one worker remembers; further ones are merged anew each time
LOOKUP_CHARS = 64  # longer words aren't remembered
ROWS_AT_ONCE = 500


class PieceVocabulary:
    """Merges and their ids, read from a sentencepiece model file."""

    def __init__(self, model_file: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = self.library.get_piece_size()
        self.pieces = [self.library.id_to_piece(i) for i in range(n)]
        special = [i for i in range(n) if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)]
        self.bytes = {int(self.pieces[i][1:-1], 16): i for i in special if self.library.is_byte(i)}
        self.byte_of = {i: value for value, i in self.bytes.items()}
        self.unknown = self.library.unk_id()
        self.ids = {p: i for i, p in enumerate(self.pieces)}
        for i in special:
            del self.ids[self.pieces[i]]
        self.scores = {p: self.library.get_score(i) for p, i in self.ids.items()}
        self.words_apart = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.lines_apart = not any("\n" in p for p in self.ids)

    def merge(self, text: str) -> list[int]:
        """The ids of a text whose spaces are already written as ``SPACE``."""
        if self.lines_apart and "\n" in text:
            newline, out = self._fallback("\n"), []
            for i, line in enumerate(text.split("\n")):
                out += (newline if i else []) + self.merge(line)
            return out
        symbols = list(text)
        after = [*range(1, len(symbols)), -1]
        before = [*range(-1, len(symbols) - 1)]
        agenda: list[tuple[float, int, int, str]] = []
        scores = self.scores

        def propose(left: int, right: int) -> None:
            joined = symbols[left] + symbols[right]
            if joined in scores:
                agenda.append((-scores[joined], left, right, joined))

        for i in range(len(symbols) - 1):
            propose(i, i + 1)
        heapq.heapify(agenda)
        while agenda:
            _, left, right, joined = heapq.heappop(agenda)
            if not symbols[left] or after[left] != right or symbols[left] + symbols[right] != joined:
                continue  # one of the two has been merged meanwhile
            symbols[left], symbols[right] = joined, ""
            after[left] = follows = after[right]
            if follows >= 0:
                before[follows] = left
            for a, b in ((before[left], left), (left, follows)):
                if a >= 0 and b >= 0 and (new := symbols[a] + symbols[b]) in scores:
                    heapq.heappush(agenda, (-scores[new], a, b, new))
        out = []
        for symbol in symbols:
            if symbol:
                known = self.ids.get(symbol)
                out += self._fallback(symbol) if known is None else [known]
        return out

    def _fallback(self, symbol: str) -> list[int]:
        return [self.bytes[b] for b in symbol.encode()] if self.bytes else [self.unknown]

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, spaces written as such; the first one is the encoder's and not yet removed."""
        parts, raw = [], bytearray()
        for i in ids:
            if i in self.byte_of:
                raw.append(self.byte_of[i])
                continue
            if raw:
                parts.append(raw.decode(errors="replace"))
                raw = bytearray()
            parts.append(" ⁇ " if i == self.unknown else self.pieces[i].replace(SPACE, " "))
        return "".join(parts) + raw.decode(errors="replace")


class WordLookup(dict):
    """Packed ids of each word (a run of spaces and what follows, without its first space)."""

    def __init__(self, vocabulary: PieceVocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.changed: dict[str, str] = {}  # words that don't decode to themselves
        self.corrected: set[str] = set()  # words for which the library has other ids

    def __missing__(self, word: str) -> bytes:
        ids = self.vocabulary.merge(SPACE + word)
        return self._keep(word, ids)

    def _keep(self, word: str, ids: list[int]) -> bytes:
        packed = np.array(ids, np.int32).tobytes()
        decoded = self.vocabulary.decode(ids)
        if decoded != " " + word.replace(SPACE, " "):
            self.changed[word] = decoded
        if len(self) < LOOKUP_WORDS and len(word) <= LOOKUP_CHARS:
            self[word] = packed
        return packed

    def learn(self, words: set[str]) -> dict[str, bytes]:
        """Merge new words and compare them with the library; returns all of them."""
        new = [w for w in words if w not in self]
        known = self.vocabulary.library.encode(new, num_threads=1) if new else []
        out = {}
        for word, expected in zip(new, known, strict=True):
            ids = self.vocabulary.merge(SPACE + word)
            if word and ids != expected:
                self.corrected.add(word)
                ids = expected
            out[word] = self._keep(word, ids)
        return out


@lru_cache(maxsize=1)
def _lookup(model_file: str) -> WordLookup:
    return WordLookup(PieceVocabulary(model_file))


def _words(text: str) -> list[str]:
    words = text.split(" ")
    if SPACE in text or "" in words:
        words = [w[1:] for w in re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))]
    return words


def encode_texts(texts: list[str], lookup: WordLookup) -> Iterator[tuple[bytes, str, int]]:
    """Packed ids, their decoding and the number of corrected words for each text."""
    vocabulary = lookup.vocabulary
    split = [_words(t) if t else [] for t in texts] if vocabulary.words_apart else [[SPACE.join(t.split(" "))] if t else [] for t in texts]
    new = lookup.learn({w for words in split for w in words if w not in lookup})
    for text, words in zip(texts, split, strict=True):
        packed = b"".join([lookup[w] if w in lookup else new[w] for w in words]) if new else b"".join(map(lookup.__getitem__, words))
        decoded = text.replace(SPACE, " ")
        if lookup.changed and not lookup.changed.keys().isdisjoint(words):
            decoded = "".join(lookup.changed.get(w, " " + w.replace(SPACE, " ")) for w in words)[1:]
        fixed = sum(w in lookup.corrected for w in words) if lookup.corrected else 0
        yield packed, decoded, fixed


def _encoded_batches(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    lookup = _lookup(model_file)
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            texts = part.column(1).fill_null("").to_pylist()
            packed, decoded, fixed = zip(*encode_texts(texts, lookup), strict=True)
            offsets = np.zeros(len(texts) + 1, np.int32)
            np.cumsum([len(p) // 4 for p in packed], out=offsets[1:])
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), ids, pa.array(decoded, pa.string()), pa.array(fixed, pa.int64())], ["_id", "_ids", "_decoded", "_corrected"]
            )


def encoded(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id with ``token_ids``, ``decoded`` (the text the ids stand for) and ``n_corrected``.

    ``n_corrected`` counts words whose ids were taken from the library because the merges
    gave others.  Null and empty texts have no tokens and decode to an empty text.
    Other columns are not read; repeated and missing ids are kept as they are.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    return (
        docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
        .mapInArrow(
            lambda batches: _encoded_batches(batches, model_file), f"_id {id_type}, _ids array<int>, _decoded string, _corrected bigint"
        )
        .toDF(id_column, "token_ids", "decoded", "n_corrected")
    )


def document_tokens(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Token counts and digests of all documents: doc_id, n_tokens, ids_sha256, decoded_sha256, n_corrected.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """
    return token_digests(encoded(read_table(spark, source_dir, "documents"), model_file or default_model()))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_digests(tokens: DataFrame) -> DataFrame:
    """Reduce encoded documents to counts and SHA-256 digests of their ids (decimal, comma-joined) and decoded text."""
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_corrected",
    )
