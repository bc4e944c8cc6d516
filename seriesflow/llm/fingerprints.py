"""FracMinHash text sketches, implemented with built-in Spark functions only.

A sketch is the sorted array of all shingle hashes in the lowest `1 / scale` of the hash range. Its
size grows with the text, and shingles are sampled consistently across texts. Sketches can therefore
be merged by union and, unlike fixed-size sketches, can estimate containment between texts of very
different lengths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.errors import InvalidSettingError
from seriesflow.llm.columns import WORD_PATTERN, let

_MAX_HASH = (1 << 63) - 1


@dataclass(frozen=True)
class Sketcher:
    """Builds and compares sketches. Only sketches built with the same settings are comparable."""

    shingle_words: int = 5
    scale: int = 8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.scale < 1:
            raise InvalidSettingError("shingle_words and scale must be at least 1")

    @property
    def threshold(self) -> int:
        return _MAX_HASH // self.scale

    def with_sketch(self, docs: DataFrame) -> DataFrame:
        """Add or replace `sketch` without a shuffle, preserving all rows and other columns."""
        return docs.withColumn("sketch", self.sketch(F.col("text")))

    def sketch(self, text: Column) -> Column:
        """Compute a sketch from the lowercased words of the full text.

        A text shorter than `shingle_words` is treated as one shingle. If no hash is under the
        threshold, the smallest is retained so that short texts stay distinguishable. Texts that are
        null or have no words get the maximum hash, which is dropped when merged with any other.
        """
        lowered = F.lower(F.coalesce(text, F.lit("")))
        word_hashes = F.transform(
            F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0),
            lambda w: F.xxhash64(w),
        )
        return let(let(word_hashes, self._shingle_hashes), self._retained)

    def merge(self, first: Column, second: Column) -> Column:
        """Merge two sketches into the sketch of the union of their shingles."""
        return let(F.concat(first, second), self._retained)

    def resemblance(self, first: Column, second: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingles. Identical sketches score 1."""
        return let(
            F.size(F.array_intersect(first, second)),
            lambda overlap: overlap / (F.size(first) + F.size(second) - overlap),
        )

    def containment(self, part: Column, whole: Column) -> Column:
        """Estimate the fraction of `part`'s shingles that occur in `whole`.

        Returns null if `part` is too short to have a hash under the threshold, unless `whole` also
        contains its single fallback hash.
        """
        overlap = F.size(F.array_intersect(part, whole))
        return F.when(
            (part[0] <= self.threshold) | (overlap > 0), overlap / F.size(part)
        )

    def merge_groups(self, sketches: DataFrame, key: str) -> DataFrame:
        """Merge `sketch` values by `key`, returning one row per key and retained `hash`.

        A source's sketch grows with the source, so it is never collected into a single array.
        """
        hashes = sketches.select(key, F.explode("sketch").alias("hash"))
        return hashes.filter(F.col("hash") <= self.threshold).distinct()

    def _shingle_hashes(self, word_hashes: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            # Indexing past the end of a short text returns nulls, which xxhash64 ignores.
            window = [
                F.get(word_hashes, start + offset)
                for offset in range(self.shingle_words)
            ]
            return F.shiftrightunsigned(F.xxhash64(*window), 1)

        last_start = F.greatest(F.size(word_hashes) - self.shingle_words, F.lit(0))
        hashes = F.transform(F.sequence(F.lit(0), last_start), hash_shingle)
        return F.when(F.size(word_hashes) > 0, hashes).otherwise(F.lit([_MAX_HASH]))

    def _retained(self, hashes: Column) -> Column:
        return let(
            F.greatest(F.array_min(hashes), F.lit(self.threshold)),
            lambda cutoff: F.sort_array(
                F.array_distinct(F.filter(hashes, lambda h: h <= cutoff))
            ),
        )


def sketch_to_hex(sketch: Column) -> Column:
    """Format a sketch as comma-separated hexadecimal numbers."""
    return F.array_join(F.transform(sketch, lambda value: F.hex(value)), ",")
