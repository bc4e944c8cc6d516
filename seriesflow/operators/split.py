"""Chronological train/test split.

With all n rows ordered by time, the split time is the time at position floor(0.8 n). Earlier rows
form the training set and the rest form the test set, which prevents look-ahead leakage. Only the
row counts per hour or date are sorted, never the rows, so the date range bounds the sort size.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from seriesflow.errors import EmptySplitError
from seriesflow.functions import utc

TRAIN_SHARE = Fraction(4, 5)
TRAIN, TEST = "train", "test"


@dataclass(frozen=True)
class Split:
    """A split point on the column named by `time`, with the train and test row counts."""

    time: str
    at: datetime | date | None
    train_rows: int
    test_rows: int

    def train(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col(self.time) < F.lit(self.at))

    def test(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col(self.time) >= F.lit(self.at))

    def side(self) -> Column:
        return F.when(F.col(self.time) < F.lit(self.at), TRAIN).otherwise(TEST)

    def require_both_sides(self) -> Split:
        if not (self.train_rows and self.test_rows):
            raise EmptySplitError(
                f"cannot train: the split by {self.time} leaves {self.train_rows} training rows "
                f"and {self.test_rows} test rows"
            )
        return self

    def __str__(self) -> str:
        total = max(self.train_rows + self.test_rows, 1)
        return (
            f"split at {self.at}: {self.train_rows} training rows ({self.train_rows / total:.1%}), "
            f"{self.test_rows} test rows ({self.test_rows / total:.1%})"
        )


def side_for_rank(
    rank: Column, row_count: Column, train_share: Fraction = TRAIN_SHARE
) -> Column:
    """Label row `rank` of `row_count` as train or test, using exact integer arithmetic."""
    is_train = (
        rank.cast("bigint") * train_share.denominator
        <= row_count * train_share.numerator
    )
    return F.when(is_train, TRAIN).otherwise(TEST)


def with_split_side(
    counts: DataFrame, time_col: str, train_share: Fraction = TRAIN_SHARE
) -> DataFrame:
    """Add a train/test `side` column to a DataFrame with `n_rows` per distinct time."""
    time_window = Window.orderBy(time_col)
    full_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count = F.sum("n_rows")
    return counts.withColumn(
        "side",
        side_for_rank(
            row_count.over(time_window), row_count.over(full_window), train_share
        ),
    )


def describe_split(
    df: DataFrame, time_col: str = "datetime", train_share: Fraction = TRAIN_SHARE
) -> DataFrame:
    """Return the row count, percentage and time range of each non-empty side of the split."""
    counts = df.groupBy(time_col).agg(F.count("*").alias("n_rows"))
    first_col = f"first_{time_col}"
    last_col = f"last_{time_col}"
    side_stats = (
        with_split_side(counts, time_col, train_share)
        .groupBy("side")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min(time_col).alias(first_col),
            F.max(time_col).alias(last_col),
        )
    )
    global_window = Window.partitionBy()
    return side_stats.select(
        "side",
        "n_rows",
        (100 * F.col("n_rows") / F.sum("n_rows").over(global_window)).alias(
            "share_percent"
        ),
        first_col,
        last_col,
        F.max(first_col).over(global_window).alias("split_time"),
    )


def compute_split(
    df: DataFrame, time_col: str = "datetime", train_share: Fraction = TRAIN_SHARE
) -> Split:
    """Compute the split point of `df`, so train and test become simple pushed-down filters."""
    is_timestamp = isinstance(df.schema[time_col].dataType, TimestampType)
    # Collect epoch microseconds, as timestamps would be converted to the driver's time zone.
    split_time = F.unix_micros("split_time") if is_timestamp else F.col("split_time")
    side_stats = (
        describe_split(df, time_col, train_share)
        .select("side", "n_rows", split_time)
        .collect()
    )
    if not side_stats:
        return Split(time_col, None, 0, 0)
    sizes = {side: size for side, size, _ in side_stats}
    cutoff = side_stats[0][-1]
    return Split(
        time_col,
        utc.from_micros(cutoff) if is_timestamp else cutoff,
        sizes.get(TRAIN, 0),
        sizes[TEST],
    )
