"""Apply a chat template at the token level to produce token ids and a loss mask.

Each turn is formatted as `<turn>role<text>content</turn>`. Role and content are encoded separately,
and the three special tokens are inserted as reserved ids just above the vocabulary. As a result,
content can never encode to one of these ids, and no token spans a loss mask boundary.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.columns import text_or_empty, text_sort_keys
from seriesflow.llm.running_totals import with_exclusive_prefix_sums
from seriesflow.llm.text_arrays import to_list_array, lengths_to_offsets, slice_batches
from seriesflow.llm.tokenizing import BroadcastTokenizer
from seriesflow.session import broadcast_if_small
from seriesflow.sources.tables import materialize

SPECIAL_TOKENS = ("<turn>", "<text>", "</turn>")
TURNS_PER_BLOCK = 1_024
TOKENS_PER_PART = 1 << 18
FORMATTED_SCHEMA = (
    "conv_id long, block long, part int, is_whole boolean, "
    "input_ids array<int>, loss_mask array<boolean>"
)


class ChatTemplate:
    """Encodes and decodes chat turns. Decoding requires a lossless (e.g. byte-level) tokenizer.

    The loss mask covers the content of `trained_roles`, plus their `</turn>` if `train_on_end`.
    """

    def __init__(
        self,
        tokenizer: BroadcastTokenizer,
        trained_roles: Sequence[str] = ("assistant",),
        train_on_end: bool = False,
    ) -> None:
        self._tokenizer = tokenizer
        self._trained_roles = list(trained_roles)
        self._train_on_end = train_on_end
        self._controls = [*SPECIAL_TOKENS, *tokenizer.added_strings]
        vocab_size = tokenizer.vocabulary_size
        self.turn_id, self.text_id, self.end_id = range(
            vocab_size, vocab_size + len(SPECIAL_TOKENS)
        )

    def escape(self, texts: pa.Array) -> pa.Array:
        """Escape backslashes, then template and tokenizer special tokens, e.g. `<\\/turn>`."""
        texts = pc.replace_substring(texts, "\\", "\\\\")
        for token in self._controls:
            texts = pc.replace_substring(texts, token, f"{token[0]}\\{token[1:]}")
        return texts

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def assemble(self, roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the concatenated token ids and loss mask of all turns, and the turn offsets."""
        encoder = self._tokenizer.encoder()
        role_ids, role_offsets = encoder.encode(self.escape(roles))
        text_ids, text_offsets = encoder.encode(self.escape(texts))
        offsets = (
            role_offsets
            + text_offsets
            + len(SPECIAL_TOKENS) * np.arange(len(roles) + 1)
        )
        turn_pos, end_pos = offsets[:-1], offsets[1:] - 1
        text_pos = turn_pos + np.diff(role_offsets) + 1

        ids = np.empty(offsets[-1], np.int32)
        ids[turn_pos], ids[text_pos], ids[end_pos] = (
            self.turn_id,
            self.text_id,
            self.end_id,
        )
        ids[_ranges_to_mask(turn_pos + 1, text_pos, len(ids))] = role_ids
        ids[_ranges_to_mask(text_pos + 1, end_pos, len(ids))] = text_ids

        is_trained = np.isin(roles.to_numpy(zero_copy_only=False), self._trained_roles)
        loss_ends = end_pos[is_trained] + self._train_on_end
        return (
            ids,
            _ranges_to_mask(text_pos[is_trained] + 1, loss_ends, len(ids)),
            offsets,
        )

    def render(self, ids: np.ndarray) -> str:
        """Decode `ids` to formatted text, preserving special tokens and escape sequences."""
        decode = partial(
            self._tokenizer.encoder().tokenizer.decode, skip_special_tokens=False
        )
        segments, start, id_list = [], 0, ids.tolist()
        for i in np.flatnonzero(ids >= self.turn_id).tolist():
            segments += [
                decode(id_list[start:i]),
                SPECIAL_TOKENS[id_list[i] - self.turn_id],
            ]
            start = i + 1
        return "".join(segments) + decode(id_list[start:])

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text into the original (role, text) pair for each turn."""
        turn_pattern = "(.*?)".join(map(re.escape, SPECIAL_TOKENS))
        turns = re.findall(turn_pattern, formatted, flags=re.DOTALL)
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def format_conversations(
    turns: DataFrame, template: ChatTemplate, part_tokens: int = TOKENS_PER_PART
) -> DataFrame:
    """Build `input_ids` and `loss_mask` from rows of `conv_id`, `turn`, `role` and `text`.

    A typical conversation produces one row, flagged `is_whole`. A very long one is split across
    tasks in blocks of 1,024 turns, and a new part starts after the turn that reaches `part_tokens`.
    Ordering its rows by `block` and `part` reconstructs it; turns are never split or dropped.

    A null role or text is treated as empty, and null turn numbers sort last. Ties on turn number
    are broken by role and text prefix, and duplicate rows are kept. Rows with a null `conv_id`
    form one conversation. Other columns are ignored, and empty input produces no rows.
    """
    text = text_or_empty()
    normalized = turns.select(
        F.col("conv_id").cast("long"),
        text_or_empty("role").alias("role"),
        text.alias("text"),
        F.struct(
            F.col("turn").isNull().alias("is_unnumbered"),
            "turn",
            text_or_empty("role").alias("role"),
            *text_sort_keys(text),
        ).alias("place"),
    )
    blocks = _assign_blocks(normalized).repartition("conv_id", "block")
    ordered = blocks.sortWithinPartitions("conv_id", "block", "place").drop("place")
    return ordered.mapInArrow(
        partial(_format_batches, template, part_tokens), FORMATTED_SCHEMA
    )


def _assign_blocks(turns: DataFrame) -> DataFrame:
    """Add each turn's `block` index and an `is_sole` flag for single-block conversations.

    Turn positions are computed only for conversations that span multiple blocks.
    """
    single_block = {"block": F.lit(0).cast("long"), "is_sole": F.lit(True)}
    counts = turns.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids = materialize(
        counts.filter(F.col("count") > TURNS_PER_BLOCK), "long-conversations"
    )
    if long_ids.isEmpty():
        return turns.withColumns(single_block)
    long_ids = broadcast_if_small(long_ids)
    join_cond = F.col("conv_id").eqNullSafe(F.col("long_id"))
    short_df = turns.join(long_ids, join_cond, "left_anti").withColumns(single_block)
    long_df = turns.join(long_ids, join_cond, "left_semi")
    indexed = with_exclusive_prefix_sums(
        long_df, {"before": F.lit(1)}, ["place"], within=["conv_id"]
    )
    block = F.floor(F.col("before") / TURNS_PER_BLOCK)
    return short_df.union(indexed.select(*turns.columns, block, F.lit(False)))


def _ranges_to_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Build a mask from disjoint ranges using a prefix sum of +1 at starts and -1 at ends."""
    deltas = np.zeros(length + 1, np.int8)
    deltas[starts] += 1
    deltas[ends] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int8) > 0


class _PartBuffer:
    """Buffers a task's output rows. Tokens can only be appended to the last row."""

    def __init__(self) -> None:
        self.keys: list[tuple] = []
        self.are_whole: list[bool] = []
        self.lengths: list[int] = []
        self.ids: list[np.ndarray] = []
        self.masks: list[np.ndarray] = []
        self.n_tokens = 0

    def begin(self, key: tuple, is_whole: bool) -> None:
        self.keys.append(key)
        self.are_whole.append(is_whole)
        self.lengths.append(0)

    def extend(self, ids: np.ndarray, mask: np.ndarray) -> None:
        self.ids.append(ids)
        self.masks.append(mask)
        self.lengths[-1] += len(ids)
        self.n_tokens += len(ids)

    def as_batch(self) -> pa.RecordBatch:
        conv_ids, blocks, parts = zip(*self.keys)
        offsets = lengths_to_offsets(np.array(self.lengths))
        return pa.record_batch(
            {
                "conv_id": pa.array(conv_ids, pa.int64()),
                "block": pa.array(blocks, pa.int64()),
                "part": pa.array(parts, pa.int32()),
                "is_whole": self.are_whole,
                "input_ids": to_list_array(np.concatenate(self.ids), offsets),
                "loss_mask": to_list_array(np.concatenate(self.masks), offsets),
            }
        )


def _iter_assembled_turns(
    template: ChatTemplate, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[tuple, bool, np.ndarray, np.ndarray]]:
    for batch in slice_batches(batches):
        ids, mask, offsets = template.assemble(batch["role"], batch["text"])
        keys = zip(batch["conv_id"].to_pylist(), batch["block"].to_pylist())
        bounds = itertools.pairwise(offsets.tolist())
        for key, is_single_block, (start, end) in zip(
            keys, batch["is_sole"].to_pylist(), bounds
        ):
            yield key, is_single_block, ids[start:end], mask[start:end]


def _format_batches(
    template: ChatTemplate, part_tokens: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = _PartBuffer()
    prev_key = None
    part_index = 0
    for key, is_single_block, ids, mask in _iter_assembled_turns(template, batches):
        if key != prev_key or buffer.lengths[-1] >= part_tokens:
            part_index = part_index + 1 if key == prev_key else 0
            if part_index:
                buffer.are_whole[-1] = False
            if buffer.n_tokens >= TOKENS_PER_PART:
                yield buffer.as_batch()
                buffer = _PartBuffer()
            buffer.begin(
                (*key, part_index), is_whole=is_single_block and not part_index
            )
            prev_key = key
        buffer.extend(ids, mask)
    if buffer.keys:
        yield buffer.as_batch()
