"""Byte-level BPE encoding and decoding using vectorized merge rounds.

The distinct words in a few megabytes of text are stored in one flat symbol array. Each round merges
the lowest-ranked pair of every word at once. Ranks are looked up by binary search over the sorted
pair keys, and words with no mergeable pairs left are removed from the array.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from ringtally.llm.batches import as_bytes, map_texts, lengths_to_offsets

# The pre-tokenization pattern that byte-level tokenizers use to split text into words. Which code
# points count as letters depends on the Unicode version of the regex package.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to their own code point in a vocabulary file. The rest map to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NO_PAIR = np.iinfo(np.int32).max


@dataclass(frozen=True)
class BytePairTokenizer:
    """A BPE tokenizer in flat arrays. Token ``i`` is ``spellings[starts[i]:starts[i + 1]]``."""

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    added_ids: dict[str, int]
    spellings: np.ndarray
    starts: np.ndarray

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairTokenizer":
        """Load a byte-level BPE file in ``tokenizers`` format. Other types raise ``ValueError``."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(spec)
        vocab = spec["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        added_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(non_printable)}
        id_to_bytes = {
            vocab[token]: bytes(map(char_to_byte.get, token))
            for token in vocab.keys() - added_ids
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in added_ids.items()
        }
        # Append an empty token to represent all out-of-vocabulary IDs.
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
        ]
        # Append a maximum-value sentinel key to keep binary search results in bounds.
        keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges] + [2**63 - 1]
        )
        order = np.argsort(keys, kind="stable")
        return cls(
            byte_ids=np.array(
                [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
                np.int32,
            ),
            pair_keys=keys[order],
            pair_ranks=order.astype(np.int32),
            merged_ids=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
            added_ids=added_ids,
            spellings=np.frombuffer(b"".join(token_bytes), np.uint8),
            starts=lengths_to_offsets([len(token) for token in token_bytes]),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token IDs. Added tokens found in the text map to their own IDs."""
        words = [pa.array(text_words, pa.string()) for text_words in self._split(texts)]
        encoded = (
            pa.chunked_array(words, pa.string()).combine_chunks().dictionary_encode()
        )
        ids, offsets = self._merge(*self._symbols(encoded.dictionary))
        codes = encoded.indices.to_numpy()
        spans = pairwise(lengths_to_offsets(list(map(len, words))))
        ids_per_text = [
            _gather_slices(ids, offsets, codes[start:end]) for start, end in spans
        ]
        return pa.array(ids_per_text, pa.list_(pa.int32()))

    def decode(self, ids: pa.Array) -> list[str]:
        """Decode each list of token IDs, skipping unknown IDs and replacing invalid UTF-8."""
        unknown_id, texts = len(self.starts) - 2, []
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        for start, end in pairwise(
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ):
            row_ids = flat_ids[start:end]
            valid_ids = np.where(
                (row_ids < 0) | (row_ids > unknown_id), unknown_id, row_ids
            )
            texts.append(
                str(
                    _gather_slices(self.spellings, self.starts, valid_ids),
                    "utf-8",
                    "replace",
                )
            )
        return texts

    def _split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Pre-tokenize each text into words. Added tokens are split out first and kept whole."""
        find_words = regex.compile(_PRETOKENIZE_PATTERN).findall
        split_on_added = regex.compile(r"(\L<added>)", added=list(self.added_ids)).split
        for text in map(str, texts):
            parts = (
                split_on_added(text)
                if any(token in text for token in self.added_ids)
                else [text]
            )
            words = []
            for i, part in enumerate(parts):
                words += [part] if i % 2 else find_words(part, concurrent=False)
            yield words

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbols of all words and the word index of each symbol."""
        word_bytes = as_bytes(words)
        symbols = self.byte_ids[np.frombuffer(b"".join(word_bytes), np.uint8)]
        lengths = np.fromiter(map(len, word_bytes), np.int64)
        word_ids = np.repeat(np.arange(len(word_bytes), dtype=np.int32), lengths)
        keep = np.ones(len(symbols), bool)
        offsets = lengths_to_offsets(lengths)
        for token, token_id in self.added_ids.items():
            if (word_id := words.index(token).as_py()) >= 0:
                symbols[offsets[word_id]] = token_id
                keep[offsets[word_id] + 1 : offsets[word_id + 1]] = False
        return symbols[keep], word_ids[keep]

    def _merge(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges until none remain. Return the flat token IDs and per-word offsets."""
        finished = [(symbols[:0], word_ids[:0])]
        ranks = self._ranks(symbols, word_ids, np.arange(len(symbols)))
        while len(symbols):
            word_starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            lengths = np.diff(word_starts, append=len(word_ids))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, word_starts), lengths)
            keep = min_ranks != _NO_PAIR
            finished.append((symbols[~keep], word_ids[~keep]))

            positions = _drop_overlapping_merges(
                np.flatnonzero(keep & (ranks == min_ranks))
            )
            symbols[positions] = self.merged_ids[ranks[positions]]
            keep[positions + 1], ranks[positions] = False, -1
            symbols = symbols[keep]
            word_ids = word_ids[keep]
            ranks = ranks[keep]
            merged = np.flatnonzero(ranks < 0)
            changed = np.concatenate([merged, merged[merged > 0] - 1])
            ranks[changed] = self._ranks(symbols, word_ids, changed)
        token_ids, word_ids = map(np.concatenate, zip(*finished))
        return token_ids[np.argsort(word_ids, kind="stable")], lengths_to_offsets(
            np.bincount(word_ids)
        )

    def _ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each of ``positions``."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        keys = symbols[positions].astype(np.int64) << 32 | symbols[next_positions]
        key_indices = np.searchsorted(self.pair_keys, keys)
        is_pair = (
            (self.pair_keys[key_indices] == keys)
            & (word_ids[positions] == word_ids[next_positions])
            & (next_positions > positions)
        )
        return np.where(is_pair, self.pair_ranks[key_indices], _NO_PAIR)


def encode_documents(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Tokenize each row's ``text`` without a shuffle, returning ``doc_id`` and ``token_ids``.

    Null and empty texts have no tokens. No special tokens, padding or truncation are applied.
    """
    return map_texts(
        docs, ["doc_id"], lambda t: [tokenizer.encode(t)], "token_ids array<int>"
    )


def encode_and_decode(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Tokenize like `encode_documents` and add the round-trip ``decoded`` text in the same pass.

    Token IDs are packed as little-endian 32-bit integers, the format trainers read. Spark also
    transfers this much faster than arrays.
    """

    def round_trip(texts: pa.Array) -> list:
        ids = tokenizer.encode(texts)
        return [_pack_token_ids(ids), tokenizer.decode(ids)]

    return map_texts(docs, ["doc_id"], round_trip, "token_ids binary, decoded string")


def decode_tokens(token_ids: str | Column, tokenizer: BytePairTokenizer) -> Column:
    """Decode array or packed token IDs, including added tokens. Null decodes to an empty string."""

    @arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        ids = column if pa.types.is_list(column.type) else _unpack_token_ids(column)
        return pa.array(tokenizer.decode(ids), pa.string())

    return decode(token_ids)


def _pack_token_ids(ids: pa.Array) -> list[bytes]:
    flat_ids = ids.values.to_numpy().astype("<u4")
    return [
        flat_ids[start:end].tobytes()
        for start, end in pairwise(ids.offsets.to_pylist())
    ]


def _unpack_token_ids(packed: pa.Array) -> pa.Array:
    return pa.array([np.frombuffer(ids or b"", "<i4") for ids in as_bytes(packed)])


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run: in ``aaa``, only the left pair merges."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


def _gather_slices(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Concatenate ``values[offsets[i]:offsets[i + 1]]`` for each ``i`` in ``indices``."""
    starts = offsets[indices]
    lengths = offsets[indices + 1] - starts
    output_offsets = lengths_to_offsets(lengths)
    return values[
        np.repeat(starts - output_offsets[:-1], lengths) + np.arange(output_offsets[-1])
    ]


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or spec.get("normalizer")
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
