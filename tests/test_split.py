import pytest

from seriesflow.errors import EmptySplitError
from seriesflow.operators.split import compute_split
from seriesflow.sources.tables import create_local_df
from tests.builders import at


def create_hours_df(spark, hours):
    return create_local_df(spark, [(at(hour),) for hour in hours], "datetime timestamp")


@pytest.mark.parametrize(
    "hours",
    [range(5), range(10), range(11), [0, 1, 2, 2, 2], [0] * 8 + [1, 2], [0] + [50] * 9],
)
def test_splits_at_80th_percentile_with_ties_in_test_set(spark, hours):
    df = create_hours_df(spark, hours)
    split = compute_split(df)
    cutoff = sorted(hours)[len(hours) * 4 // 5]
    assert split.at.replace(tzinfo=None) == at(cutoff)
    assert (
        split.train_rows
        == split.train(df).count()
        == sum(hour < cutoff for hour in hours)
    )
    assert split.test_rows == split.test(df).count() == len(hours) - split.train_rows


@pytest.mark.parametrize("hours", [[], [1], [3, 3, 3, 3, 3]])
def test_rejects_split_with_empty_training_set(spark, hours):
    with pytest.raises(
        EmptySplitError, match=f"0 training rows and {len(hours)} test rows"
    ):
        compute_split(create_hours_df(spark, hours)).require_both_sides()
