"""Tokenize text in Spark tasks using the `tokenizers` library."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from seriesflow.errors import InvalidSettingError
from seriesflow.llm.text_arrays import (
    to_binary_array,
    flatten_bytes,
    hash_values,
    is_ascii_letter,
    is_space,
    sorted_search,
)

CACHE_BYTES = 24 << 20
# Encoding needs little memory per byte, and larger slices benefit more from word deduplication.
ENCODED_SLICE_BYTES = 2 << 20
_TEXTS_PER_CALL = 1_000
# Covers each boundary type in `_find_split_points`, next to characters tokenizers treat specially.
_PROBE_TEXT = (
    "It's 12 345.\n\n  Éa, ß  b... c,d.e ́f\t\r\n ΑΣ ΑΣ. x.'s <|endoftext|>  a.\n{ }\n"
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InvalidSettingError(
            "set TOKENIZER_DIR to the folder with the tokenizer files"
        )
    return os.path.join(directory, name)


class _TokenCache:
    """Token IDs by text piece. The sorted hash index keeps it to a quarter of a dict's size."""

    def __init__(self) -> None:
        # Row 0 is a sentinel: an empty piece with the maximum hash keeps lookups in bounds.
        self.pieces = self.ids = pa.array([b""])
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._rows = np.zeros(1, np.int32)

    @property
    def nbytes(self) -> int:
        return sum(
            array.nbytes for array in (self.pieces, self.ids, self._hashes, self._rows)
        )

    def find(
        self, pieces: pa.Array, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a candidate row index for each piece and a mask of cache hits."""
        rows = self._rows[sorted_search(self._hashes, hashes)]
        return rows, pc.equal(self.pieces.take(rows), pieces).to_numpy(
            zero_copy_only=False
        )

    def add(self, pieces: pa.Array, hashes: np.ndarray, ids: pa.Array) -> np.ndarray:
        """Cache new pieces and return their row indices."""
        rows = len(self.pieces) + np.arange(len(pieces))
        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
        self._rows = np.insert(self._rows, insert_positions, rows[order])
        self.pieces = pa.concat_arrays([self.pieces, pieces])
        self.ids = pa.concat_arrays([self.ids, ids])
        return rows

    def forget_newer_half(self) -> None:
        """Evict the newer half. Frequent pieces appear early, so older entries get most hits."""
        num_retained = (len(self.pieces) + 1) // 2
        is_retained = self._rows < num_retained
        self._hashes, self._rows = self._hashes[is_retained], self._rows[is_retained]
        self.pieces, self.ids = self.pieces[:num_retained], self.ids[:num_retained]


class CachingEncoder:
    """A faster encoder with the same IDs as `Tokenizer.encode(text, add_special_tokens=False)`.

    Most tokenizers never merge across word boundaries, and words repeat often in a corpus. Texts
    are therefore split at word boundaries, and only pieces missing from a bounded cache are
    tokenized. Falls back to whole texts if a probe shows that splitting changes the output.
    """

    def __init__(self, definition: str) -> None:
        # Spark runs one task per core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._memory = _TokenCache()
        probe = pa.array([_PROBE_TEXT])
        self._by_word = np.array_equal(
            self._encode_words(probe)[0], self._tokenize([_PROBE_TEXT])[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token IDs and the offsets of each text."""
        if self._by_word:
            return self._encode_words(texts)
        return self._tokenize(texts.fill_null("").to_pylist())

    def encode_documents(
        self, texts: pa.Array, eos_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `encode`, but append `eos_id` to each text."""
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        split_points = _find_split_points(data, text_offsets)
        pieces = to_binary_array(data, split_points).dictionary_encode()
        packed, byte_offsets = flatten_bytes(
            self._packed_ids(pieces.dictionary).take(pieces.indices)
        )
        return (
            packed.view("<u4"),
            byte_offsets[np.searchsorted(split_points, text_offsets)] // 4,
        )

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token IDs as one binary value. `pieces` must be distinct."""
        if self._memory.nbytes > CACHE_BYTES:
            self._memory.forget_newer_half()
        hashes = hash_values(pieces)
        rows, is_cached = self._memory.find(pieces, hashes)
        if not is_cached.all():
            misses = pieces.filter(~is_cached)
            ids = to_binary_array(*self._tokenize(misses.cast(pa.string()).to_pylist()))
            rows[~is_cached] = self._memory.add(misses, hashes[~is_cached], ids)
        return self._memory.ids.take(rows)

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = [], [0]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                offsets.append(len(ids))
        return np.array(ids, "<u4"), np.array(offsets)


class BroadcastTokenizer:
    """A tokenizer that is read once and broadcast, so executors need no copy of its file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(definition)
        self.vocabulary_size = tokenizer.get_vocab_size()
        self.added_strings = [
            t.content for t in tokenizer.get_added_tokens_decoder().values()
        ]
        self._state = spark.sparkContext.broadcast({"definition": definition})

    def encoder(self) -> CachingEncoder:
        """Return this process's encoder, cached in the broadcast value for reuse across tasks."""
        state = self._state.value
        if "encoder" not in state:
            state["encoder"] = CachingEncoder(state["definition"])
        return state["encoder"]

    def narrowest_id_type(self, eos_id: int) -> str:
        """Return the smallest NumPy dtype, uint16 or uint32, that fits every token ID."""
        return "<u2" if max(self.vocabulary_size - 1, eos_id) < 1 << 16 else "<u4"


def _find_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into pieces.

    Splits fall at text boundaries, before whitespace that follows a visible character, and before
    a period or comma that follows an ASCII letter.
    """
    ends_visible = (data > 0x20) & (data < 0x7F)
    # The ranges U+00C0 to U+07FF and U+4000 to U+DFFF contain no Unicode whitespace.
    ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    ends_visible[2:] |= (data[:-2] >= 0xE4) & (data[:-2] <= 0xED)
    is_punct = (data == ord(".")) | (data == ord(","))
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (
        ends_visible[:-1] & is_space(data[1:])
        | is_ascii_letter(data[:-1]) & is_punct[1:]
    )
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
