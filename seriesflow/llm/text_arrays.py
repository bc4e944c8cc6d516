"""Helpers for processing texts as flat NumPy and Arrow arrays in Python workers.

Per-text values are stored contiguously. An `offsets` array, one longer than the number of texts,
marks where each text's values begin and end. Null texts are treated as empty throughout.
"""

from __future__ import annotations

import ctypes
import itertools
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Processing a slice takes up to about 50 times its size in memory.
SLICE_BYTES = 1 << 20
# Added to each row's text size, which caps a default slice at 16,384 rows.
_ROW_OVERHEAD_BYTES = 64


class HashedWords(NamedTuple):
    hashes: np.ndarray
    offsets: np.ndarray


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding at most `slice_bytes` of `text`, plus one more row."""
    for batch in batches:
        if len(batch):
            row_sizes = pc.binary_length(batch["text"]).fill_null(
                0
            ).to_numpy() + np.int64(_ROW_OVERHEAD_BYTES)
            split_indices = (
                np.flatnonzero(
                    np.diff(lengths_to_offsets(row_sizes)[:-1] // slice_bytes)
                )
                + 1
            )
            for start, stop in itertools.pairwise([0, *split_indices, len(batch)]):
                yield batch.slice(start, stop - start)
                pa.default_memory_pool().release_unused()
            _trim_heap()


def _trim_heap() -> None:
    """Release freed memory to the OS. Otherwise an idle worker retains its peak allocation."""
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def apply_text_udf(
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema_ddl: str,
    **inputs: Column,
) -> Column:
    """Apply `func` to slices of `text` and any other `inputs`, returning a `schema_ddl` struct."""
    struct_type = StructType.fromDDL(schema_ddl)
    names = list(inputs)
    arrow_schema = pa.schema(to_arrow_type(struct_type))

    def evaluate(*arrays: pa.Array) -> pa.Array:
        slices = slice_batches([pa.record_batch(list(arrays), names=names)])
        results = [pa.record_batch(dict(func(batch)), arrow_schema) for batch in slices]
        return pa.concat_arrays([result.to_struct_array() for result in results])

    # Marked nondeterministic so the optimizer cannot copy the UDF into filters and run it twice.
    return F.arrow_udf(evaluate, struct_type).asNondeterministic()(*inputs.values())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the row that each flattened value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting `values` at `offsets`, without copying the values."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    lowercase = data | 0x20
    return (lowercase >= ord("a")) & (lowercase <= ord("z"))


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value, stable across processes."""
    byte_strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def sorted_search(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Like `np.searchsorted`, but look up `keys` in sorted order to avoid most CPU cache misses."""
    order = np.argsort(keys)
    indices = np.empty_like(order)
    indices[order] = np.searchsorted(sorted_values, keys[order])
    return indices


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, each word's dictionary code, and the per-text word offsets."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    encoded = tokens.dictionary_encode()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    counts = count_per_text(is_word, token_lists.offsets.to_numpy())
    return (
        encoded.dictionary,
        encoded.indices.to_numpy()[is_word],
        lengths_to_offsets(counts),
    )


def hash_words(texts: pa.Array) -> HashedWords:
    """Return a 64-bit hash of each word, hashing each distinct word only once."""
    vocabulary, codes, offsets = dictionary_encode_words(texts)
    return HashedWords(hash_values(vocabulary).take(codes), offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def hash_word_windows(words: HashedWords, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the window of up to `width` words starting at each word, and flag complete windows."""
    n_words = len(words.hashes)
    n_remaining = np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(
        n_words
    )
    window_hashes = words.hashes.copy()
    for step in range(1, min(width, n_words)):
        extended_hashes = mix64(window_hashes[:-step]) + words.hashes[step:]
        np.copyto(
            window_hashes[:-step], extended_hashes, where=n_remaining[:-step] > step
        )
    return window_hashes, n_remaining >= width
