"""Store a corpus as Arrow files of fixed-length token sequences that a trainer can memory-map.

A corpus directory holds `manifest`, a Parquet table with one row per file, and the files under
`sequences/`. Each is an uncompressed Arrow IPC file: a stream of record batches with an index in
its footer. Each row is one sequence:

    input_ids        fixed-size list of uint16, or of uint32 for a large vocabulary
    attention_mask   fixed-size list of booleans; false only for padding at the end of a file
    doc_ids          ids of the documents that end in this sequence
    doc_ends         exclusive end offset of each of those documents within the sequence

Documents are concatenated in ascending `doc_id` order. A document can span multiple sequences, but
never multiple files.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesflow.errors import InvalidSettingError
from seriesflow.llm.columns import text_or_empty, text_sort_keys
from seriesflow.llm.outputs import write_new_table
from seriesflow.llm.running_totals import range_partition
from seriesflow.llm.text_arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_batches,
)
from seriesflow.llm.tokenizing import ENCODED_SLICE_BYTES, BroadcastTokenizer
from seriesflow.sources.storage import Folder
from seriesflow.sources.tables import read_table
from seriesflow.sources.task_files import resolve_filesystem

SEQUENCES_PER_BATCH = 256
MAX_OPEN_FILES = 256
_FILE_STATS_SCHEMA = "file string, n_documents long, n_sequences long, n_tokens long"
MANIFEST_SCHEMA = f"{_FILE_STATS_SCHEMA}, first_sequence long, first_token long"


@dataclass(frozen=True)
class _TokenFileLayout:
    sequence_length: int
    end_id: int
    id_type: str


def write_token_files(
    docs: DataFrame,
    corpus_dir: str,
    tokenizer: BroadcastTokenizer,
    *,
    end_id: int,
    sequence_length: int = 2048,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, write in `doc_id` order, and return the manifest.

    Texts are range-partitioned by `doc_id` in a single shuffle, with one file per partition. Each
    task attempt writes to a unique file name and the manifest lists only successful attempts, so a
    lost executor cannot leave a partial file in the corpus. Fails if a manifest already exists.

    A null or empty text encodes to just `end_id`, and a long one spans as many sequences as needed.
    Every row is written, including duplicates. Null ids sort first. Rows with the same id are
    ordered by text prefix, and split across files if there are many. Other columns are ignored.
    Empty input gives an empty manifest and no token files.
    """
    if sequence_length < 1:
        raise InvalidSettingError("sequence_length must be at least 1")
    layout = _TokenFileLayout(
        sequence_length, end_id, tokenizer.narrowest_id_type(end_id)
    )
    write_partition = partial(
        _write_file, Folder(docs.sparkSession, corpus_dir).uri, tokenizer, layout
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sort_keys = ["doc_id", *text_sort_keys(text_or_empty())]
    file_stats = (
        range_partition(texts, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _FILE_STATS_SCHEMA)
    )
    # This unpartitioned window has only one row per shuffle partition.
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    manifest = file_stats.select(
        "*",
        F.coalesce(F.sum("n_sequences").over(preceding_files), F.lit(0)).alias(
            "first_sequence"
        ),
        F.coalesce(F.sum("n_tokens").over(preceding_files), F.lit(0)).alias(
            "first_token"
        ),
    )
    return write_new_table(manifest, f"{corpus_dir}/manifest")


def read_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read each file's relative path, counts and start offsets within the corpus."""
    return read_table(spark, f"{corpus_dir}/manifest", MANIFEST_SCHEMA)


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the stored documents as `doc_id`, `start` (corpus offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. Padding is excluded from all columns.
    """
    files = read_manifest(spark, corpus_dir).select("file", "first_token")
    return files.repartition(max(files.count(), 1)).mapInArrow(
        partial(_read_files, Folder(spark, corpus_dir).uri),
        "doc_id long, start long, n_tokens long, ids binary",
    )


class TokenFile:
    """Zero-copy random access to the sequences of one memory-mapped local file."""

    def __init__(self, path: str) -> None:
        self._reader = pa.ipc.open_file(pa.memory_map(path))
        last_index = self._reader.num_record_batches - 1
        self._length = last_index * SEQUENCES_PER_BATCH + len(
            self._reader.get_batch(last_index)
        )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views of the memory-mapped file."""
        batch_index, row = divmod(range(self._length)[index], SEQUENCES_PER_BATCH)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


class TokenCorpus:
    """Random access to all sequences in a local corpus directory, by zero-based global index.

    Files are memory-mapped lazily. A copy pickled to a data loader process opens its own mappings.
    """

    def __init__(self, corpus_dir: str) -> None:
        manifest = pq.read_table(f"{corpus_dir}/manifest").sort_by("first_sequence")
        self._folder = corpus_dir
        self._files = manifest["file"].to_pylist()
        self._offsets = lengths_to_offsets(manifest["n_sequences"].to_numpy())
        self._open = lru_cache(MAX_OPEN_FILES)(TokenFile)

    def __reduce__(self) -> tuple:
        return TokenCorpus, (self._folder,)

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        index = range(len(self))[index]
        file_index = np.searchsorted(self._offsets, index, side="right") - 1
        return self._open(f"{self._folder}/{self._files[file_index]}")[
            index - self._offsets[file_index]
        ]


def _write_file(
    uri: str,
    tokenizer: BroadcastTokenizer,
    layout: _TokenFileLayout,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sequence_batches = _iter_sequence_batches(tokenizer, layout, batches)
    first_batch = next(sequence_batches, None)
    if first_batch is None:
        return
    fs, root = resolve_filesystem(uri)
    fs.create_dir(f"{root}/sequences")
    relative_path = (
        f"sequences/{TaskContext.get().partitionId():09d}-{uuid.uuid4().hex}.arrow"
    )
    n_documents = n_sequences = n_tokens = 0
    with (
        fs.open_output_stream(f"{root}/{relative_path}", compression=None) as stream,
        pa.ipc.new_file(stream, first_batch.schema) as writer,
    ):
        for batch in itertools.chain([first_batch], sequence_batches):
            writer.write_batch(batch)
            n_documents += len(batch["doc_ids"].values)
            n_sequences += len(batch)
            n_tokens += batch["attention_mask"].values.true_count
    stats = {
        "n_documents": n_documents,
        "n_sequences": n_sequences,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist([{"file": relative_path, **stats}])


def _iter_sequence_batches(
    tokenizer: BroadcastTokenizer,
    layout: _TokenFileLayout,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and yield full batches of sequences, followed by any partial batch."""
    tokens_per_batch = SEQUENCES_PER_BATCH * layout.sequence_length
    ids = np.empty(0, layout.id_type)
    doc_ends = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for batch in slice_batches(batches, ENCODED_SLICE_BYTES):
        new_ids, offsets = tokenizer.encoder().encode_documents(
            batch["text"], layout.end_id
        )
        doc_ends = np.concatenate([doc_ends, len(ids) + offsets[1:]])
        ids = np.concatenate([ids, new_ids.astype(layout.id_type)])
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        while len(ids) >= tokens_per_batch:
            n_complete = np.searchsorted(doc_ends, tokens_per_batch, side="right")
            yield _build_sequence_batch(
                ids[:tokens_per_batch],
                doc_ids[:n_complete],
                doc_ends[:n_complete],
                layout,
            )
            ids = ids[tokens_per_batch:]
            doc_ids = doc_ids[n_complete:]
            doc_ends = doc_ends[n_complete:] - tokens_per_batch
    if len(ids):
        yield _build_sequence_batch(ids, doc_ids, doc_ends, layout)


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, doc_ends: np.ndarray, layout: _TokenFileLayout
) -> pa.RecordBatch:
    length = layout.sequence_length
    padded = np.pad(ids, (0, -len(ids) % length), constant_values=layout.end_id)
    mask = np.pad(np.ones(len(ids), bool), (0, len(padded) - len(ids)))
    list_offsets = np.searchsorted(
        doc_ends, np.arange(0, len(padded) + 1, length), side="right"
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, length),
            "doc_ids": to_list_array(doc_ids, list_offsets),
            "doc_ends": to_list_array(
                ((doc_ends - 1) % length + 1).astype(np.int32), list_offsets
            ),
        }
    )


def _read_files(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_filesystem(uri)
    for batch in batches:
        for entry in batch.to_pylist():
            with fs.open_input_file(f"{root}/{entry['file']}") as source:
                yield from _iter_stored_documents(
                    pa.ipc.open_file(source), entry["first_token"]
                )


def _iter_stored_documents(
    reader: pa.ipc.RecordBatchFileReader, start: int
) -> Iterator[pa.RecordBatch]:
    pending_ids = np.empty(0, "<u4")
    for batch in map(reader.get_batch, range(reader.num_record_batches)):
        sequences = batch["input_ids"]
        doc_ends = batch["doc_ends"]
        sequence_starts = (
            offsets_to_row_indices(doc_ends.offsets.to_numpy())
            * sequences.type.list_size
        )
        end_offsets = len(pending_ids) + sequence_starts + doc_ends.values.to_numpy()
        offsets = np.concatenate([[0], end_offsets])
        ids = np.concatenate([pending_ids, sequences.values.to_numpy()])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].values,
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
            }
        )
        pending_ids = ids[offsets[-1] :]
        start = start + offsets[-1]
