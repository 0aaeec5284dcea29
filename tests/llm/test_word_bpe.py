"""Word tokens compared with the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelspark.llm import word_bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def test_ids_and_text_equal_the_library_on_random_strings(library):
    lookup = word_bpe.ChunkLookup(word_bpe.MergeVocabulary(FILE))
    draw = random.Random(5)
    tokens = [t.removesuffix("</w>") for t in library.get_vocab() if t.isascii()]
    texts = ["".join(draw.choice(tokens) for _ in range(draw.randint(1, 4))) for _ in range(5000)]
    texts += ["".join(draw.choice("aab") for _ in range(draw.randint(1, 14))) for _ in range(2000)]
    texts += ["".join(map(chr, (draw.randint(0, 255) for _ in range(8)))) for _ in range(3000)]
    texts += ["".join(draw.choice("aé́Å漢 \x85　\x1cΣσİẞⅣ½😀'sS") for _ in range(8)) for _ in range(3000)]
    texts += ["<|endoftext|><|startoftext|>x<|endoftext|", "<|<|endoftext|>|> y", "a" * 3000, ""]
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        ids = np.frombuffer(word_bpe.encode_text(text.encode(), lookup), "<u4")
        assert ids.tolist() == expected.ids, text
        assert lookup.vocabulary.decode(ids.astype(np.int64)).decode() == library.decode(expected.ids, skip_special_tokens=False)


def test_tokens_of_odd_rows(odd_documents, library):
    texts = {r["doc_id"]: r["text"] or "" for r in odd_documents.collect()}
    tokens = word_bpe.encoded(odd_documents, FILE)
    rows = tokens.collect()
    assert len(rows) == 9
    for row in rows:
        expected = library.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == expected
        assert row["decoded"] == library.decode(expected, skip_special_tokens=False)
    assert sorted(map(str, word_bpe.decoded(tokens, FILE).collect())) == sorted(str(r).replace("decoded=", "text=") for r in tokens.select("doc_id", "decoded").collect())
    assert word_bpe.encoded(odd_documents.limit(0), FILE).count() == 0


def test_digests_of_documents(spark, scratch_dir, odd_documents, library):
    odd_documents.write.parquet(f"{scratch_dir}/documents.parquet")
    texts = {r["doc_id"]: r["text"] or "" for r in odd_documents.collect()}
    for row in word_bpe.document_word_tokens(spark, scratch_dir).collect():
        ids = library.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
