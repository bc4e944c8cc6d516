"""Lightweight per-document metrics for mixing and sharding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.columns import with_struct_fields
from seriesflow.llm.text_arrays import (
    count_per_text,
    flatten_bytes,
    is_ascii_letter,
    is_space,
    apply_text_udf,
)


def with_size_and_quality(docs: DataFrame) -> DataFrame:
    """Add or replace `size`, the word count of `text`, and `quality`, a weight from 0 to 1.

    The weight is the fraction of word bytes that are not ASCII digits, symbols or punctuation.
    Both are 0 for a null or blank text.
    """
    return with_struct_fields(
        docs, apply_text_udf(_measure, "size long, quality double", text=F.col("text"))
    )


def _measure(rows: pa.RecordBatch) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(rows["text"])
    is_whitespace = is_space(data)
    follows_boundary = np.concatenate([[True], is_whitespace])
    follows_boundary[offsets] = True
    word_bytes = np.diff(offsets) - count_per_text(is_whitespace, offsets)
    non_letter_bytes = count_per_text(
        ~(is_whitespace | is_ascii_letter(data) | (data > 0x7F)), offsets
    )
    return {
        "size": count_per_text(follows_boundary[:-1] & ~is_whitespace, offsets),
        "quality": (word_bytes - non_letter_bytes) / np.maximum(word_bytes, 1),
    }
