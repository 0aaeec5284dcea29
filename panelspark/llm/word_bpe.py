"""Encode and decode text with a byte-level merge vocabulary whose tokens know word ends, in linear time.

Merging pair after pair isn't needed to find the tokens of a word.  A sequence of
tokens is the one that the merges would give exactly if every two neighbours are
compatible, that is, if merging the symbols of the two side by side leaves both whole.
So the encoder takes the longest token at each place, found for the whole word by one
Aho-Corasick scan, and falls back to shorter ones, or steps back by a token, where the
pair table says that two neighbours can't stand together.

Words never reach over white space.  Each worker therefore remembers what lies between
two white spaces together with its ids, and encodes it once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelspark.llm.text_arrays import text_slices
from panelspark.sources.tables import read_table

WORD_END = 0x1000  # added to the code point of a word's last symbol, which differs from the same symbol inside a word
LOOKUP_ENTRIES = 400_000  # chunks, words and pairs one worker remembers of each; further ones are worked out anew each time
LOOKUP_BYTES = 64  # longer chunks aren't remembered
DECODE_TOKENS = 1 << 18  # tokens decoded at once

# What the vocabulary's split pattern says about lower-cased text of the first 256 code points.
_LETTERS, _NUMBERS, _SPACES = "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
_SIMPLE_WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^{_SPACES}{_LETTERS}{_NUMBERS}]+")


class MergeVocabulary:
    """Tokens, merges and the tables made from them, read from a tokenizer's JSON file."""

    def __init__(self, tokenizer_file: str):
        self.library = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as file:
            model = json.load(file)["model"]
        suffix = model["end_of_word_suffix"]
        self.ids = {self._marked(t, suffix): i for t, i in model["vocab"].items()}
        added = self.library.get_added_tokens_decoder()
        self.added = {t.content: i for i, t in added.items()}
        self.added_pattern = re.compile("|".join(re.escape(t) for t in sorted(self.added, key=len, reverse=True)) or r"(?!)")
        self.added_starts = {t[:2].encode() for t in self.added}

        texts = {i: t for t, i in model["vocab"].items()} | {i: t.content for i, t in added.items()}
        parts = [f"{texts.get(i, '')} ".encode() for i in range(max(texts) + 1)]
        self.spelling = np.frombuffer(b"".join(parts), np.uint8)  # all tokens' texts, each with the space that follows it
        self.offsets = np.zeros(len(parts) + 1, np.int64)
        np.cumsum([len(p) for p in parts], out=self.offsets[1:])

        n = len(parts)
        self.size = [0] * n
        self.rank, self.left, self.right = [-1] * n, [0] * n, [0] * n  # which merge makes a token, and of what
        self.merged: dict[tuple[int, int], int] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            pair = self.ids[self._marked(a, suffix)], self.ids[self._marked(b, suffix)]
            token = self.ids[self._marked(a + b, suffix)]
            self.rank[token], (self.left[token], self.right[token]) = rank, pair
            self.merged[pair] = rank
        self.matcher = ahocorasick.Automaton()
        self.shorter: list[int | None] = [None] * n  # the next shorter token that a token starts with
        for token, i in self.ids.items():
            self.size[i] = len(token)
            self.matcher.add_word(token, i)
            self.shorter[i] = next((self.ids[token[:k]] for k in range(len(token) - 1, 0, -1) if token[:k] in self.ids), None)
        self.matcher.make_automaton()
        self.symbols = {b: self.library.pre_tokenizer.pre_tokenize_str(chr(b))[0][0] for b in range(0x21, 0x7F)} | _other_symbols()
        self.compatible = lru_cache(maxsize=4 * LOOKUP_ENTRIES)(self._compatible)

    @staticmethod
    def _marked(token: str, suffix: str) -> str:
        if not token.endswith(suffix):
            return token
        token = token[: -len(suffix)]
        return token[:-1] + chr(ord(token[-1]) + WORD_END)

    def _compatible(self, a: int, b: int) -> bool:
        """Whether merging the symbols of ``a`` and ``b`` side by side gives these two tokens again.

        Undoes the merges that made the two from the last to the first.  If at any time
        the tokens at the border could have merged earlier than the merge just undone,
        they would have.  Of equal merges, the one further left comes first.
        """
        rank, before = self.rank, len(self.merged)
        while self.merged.get((a, b), before) >= before:
            if rank[a] > rank[b]:
                before, a = rank[a], self.right[a]
            elif rank[b] >= 0:
                before, b = rank[b] + 1, self.left[b]
            else:
                return True
        return False

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, written in the vocabulary's byte symbols with its end marked."""
        size, shorter = self.size, self.shorter
        longest = {end + 1 - size[token]: token for end, token in self.matcher.iter(word)}
        tokens: list[int] = []
        closed = set()  # places where no token sequence of the whole word has a border
        at, token = 0, longest[0]
        while at < len(word):
            while token is not None and (at + size[token] in closed or tokens and not self.compatible(tokens[-1], token)):
                token = shorter[token]
            if token is None:
                closed.add(at)
                token = tokens.pop()
                at -= size[token]
                token = shorter[token]
            else:
                tokens.append(token)
                at += size[token]
                token = longest.get(at)
        return tokens

    def words(self, chunk: str) -> list[str]:
        """The words of a text without added tokens, in the vocabulary's byte symbols."""
        if max(chunk) <= "\xff":
            return [w.encode().decode("latin-1").translate(self.symbols) for w in _SIMPLE_WORDS.findall(chunk.lower())]
        normal = self.library.normalizer.normalize_str(chunk)
        return [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of some ids: their tokens, parted by spaces."""
        out = []
        for at in range(0, len(ids), DECODE_TOKENS):
            part = ids[at : at + DECODE_TOKENS]
            start, length = self.offsets[part], self.offsets[part + 1] - self.offsets[part]
            place = np.cumsum(length)
            out.append(self.spelling[np.repeat(start - place + length, length) + np.arange(place[-1])].tobytes())
        return b"".join(out)[:-1]


def _other_symbols() -> dict[int, str]:
    """Byte symbols besides printable ASCII: printable Latin-1 stands for itself, all others for U+0100 and on, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class ChunkLookup(dict):
    """Packed ids of each run of bytes without ASCII white space."""

    def __init__(self, vocabulary: MergeVocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.of_word: dict[str, bytes] = {}

    def __missing__(self, chunk: bytes) -> bytes:
        text = chunk.decode()
        added = self.vocabulary.added
        at, out = 0, []
        if any(start in chunk for start in self.vocabulary.added_starts):
            for found in self.vocabulary.added_pattern.finditer(text):
                out += [*self._encode(text[at : found.start()]), _packed([added[found[0]]])]
                at = found.end()
        packed = b"".join([*out, *self._encode(text[at:])])
        if len(self) < LOOKUP_ENTRIES and len(chunk) <= LOOKUP_BYTES:
            self[chunk] = packed
        return packed

    def _encode(self, text: str) -> Iterator[bytes]:
        for word in self.vocabulary.words(text) if text else []:
            packed = self.of_word.get(word)
            if packed is None:
                packed = _packed(self.vocabulary.encode_word(word[:-1] + chr(ord(word[-1]) + WORD_END)))
                if len(self.of_word) < LOOKUP_ENTRIES and len(word) <= LOOKUP_BYTES:
                    self.of_word[word] = packed
            yield packed


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def _lookup(tokenizer_file: str) -> ChunkLookup:
    return ChunkLookup(MergeVocabulary(tokenizer_file))


def encode_text(text: bytes, lookup: ChunkLookup) -> bytes:
    """Packed ids of a text given in UTF-8."""
    return b"".join(map(lookup.__getitem__, text.split()))


def _encoded_batches(batches: Iterator[pa.RecordBatch], tokenizer_file: str) -> Iterator[pa.RecordBatch]:
    lookup = _lookup(tokenizer_file)
    for batch in batches:
        for first, end, data, bounds in text_slices(batch.column(1)):
            raw = data.tobytes()
            packed = [encode_text(raw[a:b], lookup) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            decoded = [lookup.vocabulary.decode(np.frombuffer(ids, "<u4").astype(np.int64)) for ids in packed]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first), pa.array(packed, pa.binary()), pa.array(decoded, pa.binary()).cast(pa.string())],
                ["_id", "_ids", "_decoded"],
            )


def _decoded_batches(batches: Iterator[pa.RecordBatch], tokenizer_file: str) -> Iterator[pa.RecordBatch]:
    vocabulary = _lookup(tokenizer_file).vocabulary
    for batch in batches:
        for i, ids in enumerate(batch.column(1)):
            text = vocabulary.decode(np.frombuffer(ids.as_py() or b"", "<u4").astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, 1), pa.array([text.decode()])], ["_id", "_text"])


def encoded(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id with ``token_ids`` and ``decoded``, the text these ids stand for.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers, the form in
    which training reads them.  Null and empty texts have no ids and decode to an empty
    text.  Other columns are not read; repeated and missing ids are kept as they are.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    return (
        docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
        .mapInArrow(lambda batches: _encoded_batches(batches, tokenizer_file), f"_id {id_type}, _ids binary, _decoded string")
        .toDF(id_column, "token_ids", "decoded")
    )


def decoded(tokens: DataFrame, tokenizer_file: str, id_column: str = "doc_id", ids_column: str = "token_ids") -> DataFrame:
    """Each row's id with the ``text`` of its stored token ids; null ids give an empty text."""
    id_type = tokens.schema[id_column].dataType.simpleString()
    return (
        tokens.select(F.col(id_column).alias("_id"), F.col(ids_column).alias("_ids"))
        .mapInArrow(lambda batches: _decoded_batches(batches, tokenizer_file), f"_id {id_type}, _text string")
        .toDF(id_column, "text")
    )


def document_word_tokens(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts and digests of all documents: doc_id, n_tokens, ids_sha256, decoded_sha256.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.
    """
    tokens = encoded(read_table(spark, source_dir, "documents"), tokenizer_file or default_tokenizer())
    return tokens.select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
