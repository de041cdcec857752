import hashlib
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ringtally.llm.bpe import (
    BytePairTokenizer,
    decode_tokens,
    encode_and_decode,
    encode_documents,
)
from ringtally.llm.queries import tokenize_and_check
from tests.llm.corpus import GERMAN_SYLLABLES, TextGenerator, documents

FRAGMENT_STRATEGY = st.sampled_from(
    ["<|endoftext|>", "<|end", " ", "  ", "\n", "'s", "'LL", "a", "aaa", "0"]
)
TEXT_STRATEGY = st.lists(
    FRAGMENT_STRATEGY | st.text(st.characters(exclude_categories=["Cn", "Cs"]))
).map("".join)


@pytest.fixture(scope="module")
def folder():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def tokenizer(folder):
    return BytePairTokenizer.from_file(folder / "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(folder):
    return Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, max_size=5))
def test_encode_matches_reference_tokenizer_and_round_trips(tokenizer, library, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.decode(ids) == texts


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(50_000, 51_000)))
def test_decode_matches_reference_tokenizer_for_arbitrary_ids(tokenizer, library, ids):
    decoded = tokenizer.decode(pa.array([None, ids], pa.list_(pa.int32())))
    assert decoded == ["", library.decode(ids, skip_special_tokens=False)]


def test_rejects_non_byte_level_tokenizer(folder):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer.from_file(folder / "word_bpe_49k.json")


def test_tokenizes_edge_case_documents(spark, library):
    generator = TextGenerator(1, GERMAN_SYLLABLES)
    texts = [None, "", " \r\n", "x<|endoftext|> y\0", "=" * 9999]
    texts += [generator.word(3000), generator.text(50_000)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]

    result = tokenize_and_check(documents(spark, rows)).collect()

    expected = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (packed, (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests, packed))
    assert sorted(map(tuple, result), key=repr) == sorted(expected, key=repr)


def test_decodes_array_and_packed_token_ids(spark, tokenizer):
    docs = documents(spark, [(1, "Hello world")])
    assert encode_documents(docs, tokenizer).collect() == [(1, [15496, 995])]
    for encode in (encode_documents, encode_and_decode):
        decoded = encode(docs, tokenizer).select(decode_tokens("token_ids", tokenizer))
        assert decoded.collect() == [("Hello world",)]
