"""Zero-copy word tokenisation and hashing over the data buffer of an Arrow string array."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

# Number of words hashed at once, small enough for intermediate arrays to stay in the CPU cache.
_HASH_BATCH_SIZE = 1 << 14
_LOW_32_BITS_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class WordSpans:
    """Word ``n`` is ``data[starts[n]:ends[n]]``, and text ``i`` begins at word ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "WordSpans":
        """Split texts on ASCII whitespace. The array must not contain nulls."""
        _, offsets, data = (texts := texts.cast(pa.large_string())).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        in_word = np.zeros(len(data) + 2, bool)
        np.logical_and(data != 0x20, data - 0x09 > 0x0D - 0x09, out=in_word[1:-1])
        before, after = in_word[:-1], in_word[1:]
        is_start, is_end = after > before, before > after
        is_start[offsets], is_end[offsets] = after[offsets], before[offsets]
        starts = is_start.nonzero()[0]
        return cls(data, starts, is_end.nonzero()[0], starts.searchsorted(offsets))

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices."""
        starts = self.starts.take(indices)
        lengths = self.ends.take(indices) - starts
        offsets = np.append(0, lengths.cumsum())
        data = self.data.take(
            (starts - offsets[:-1]).repeat(lengths) + np.arange(offsets[-1])
        )
        return pa.LargeStringArray.from_buffers(
            len(indices), *map(pa.py_buffer, (offsets, data))
        )

    def hashes(self) -> np.ndarray:
        """Return the XXH3 hash of each word as a signed 64-bit integer.

        Per-word call overhead costs more than the hash itself, so short words are vectorised in
        numpy and only words over 16 bytes use the xxhash library.
        """
        result = np.empty(len(self.starts), np.uint64)
        for batch_start in range(0, len(result), _HASH_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _HASH_BATCH_SIZE)
            starts = self.starts[batch]
            ends = self.ends[batch]
            batch_hashes = result[batch]
            data, lengths = self.data, ends - starts
            for min_len, max_len, hash_fn in (
                (1, 3, _xxh3_len_1to3),
                (4, 8, _xxh3_len_4to8),
                (9, 16, _xxh3_len_9to16),
            ):
                if len(
                    indices := ((lengths >= min_len) & (lengths <= max_len)).nonzero()[
                        0
                    ]
                ):
                    batch_hashes[indices] = hash_fn(
                        data, starts.take(indices), lengths.take(indices)
                    )
            indices, view = (lengths > 16).nonzero()[0], data.data
            spans = zip(starts[indices].tolist(), lengths[indices].tolist())
            batch_hashes[indices] = [
                xxhash.xxh3_64_intdigest(view[pos : pos + size]) for pos, size in spans
            ]
        return result.view(np.int64)


def _xxh3_len_1to3(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash words of 1 to 3 bytes with XXH3. Constants here and below assume its default secret."""
    acc = lengths.view(np.uint64) << 8
    for positions, shift in (
        (starts, 16),
        (starts + (lengths >> 1), 24),
        (starts + lengths - 1, 0),
    ):
        acc |= data.take(positions).astype(np.uint64) << shift
    acc = (acc ^ 0x87275A9B) * 0xC2B2AE3D27D4EB4F
    acc = (acc ^ acc >> 29) * 0x165667B19E3779F9
    return acc ^ acc >> 32


def _xxh3_len_4to8(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash words of 4 to 8 bytes with XXH3."""
    prefix, suffix = _read_prefixes_and_suffixes(data, starts, lengths, 4)
    acc = (prefix << 32 | suffix) ^ 0xC73AB174C5ECD5A2
    acc = (acc ^ acc << 49 ^ acc >> 15 ^ acc << 24 ^ acc >> 40) * 0x9FB21C651E98DF25
    acc = (acc ^ (acc >> 35) + lengths.view(np.uint64)) * 0x9FB21C651E98DF25
    return acc ^ acc >> 28


def _xxh3_len_9to16(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash words of 9 to 16 bytes with XXH3."""
    prefix, suffix = _read_prefixes_and_suffixes(data, starts, lengths, 8)
    prefix = prefix ^ 0x6782737BEA4239B9
    suffix = suffix ^ 0xAF56BC3B0996523A
    folded_product = prefix * suffix ^ _multiply_high_64(prefix, suffix)
    acc = lengths.view(np.uint64) + prefix.byteswap() + suffix + folded_product
    acc = (acc ^ acc >> 37) * 0x165667919E3779F9
    return acc ^ acc >> 32


def _read_prefixes_and_suffixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, num_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Read the first and last ``num_bytes`` bytes of each word as little-endian integers."""
    values = np.ndarray(len(data) - num_bytes + 1, f"<u{num_bytes}", data, strides=(1,))
    return values[starts].astype(np.uint64), values[
        starts + lengths - num_bytes
    ].astype(np.uint64)


def _multiply_high_64(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the upper 64 bits of the element-wise 128-bit products."""
    a = left >> 32
    b = left & _LOW_32_BITS_MASK
    c = right >> 32
    d = right & _LOW_32_BITS_MASK
    cross_term = a * d + (b * d >> 32)
    return a * c + (cross_term >> 32) + ((cross_term & _LOW_32_BITS_MASK) + b * c >> 32)
