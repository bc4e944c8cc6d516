"""Mix sources to target weights using weighted sampling (Efraimidis and Spirakis, 2006).

Each source first contributes full epochs. For the remaining partial epoch, each document gets an
exponentially distributed key divided by its quality weight, and documents are selected in ascending
key order until the budget is reached. This is weighted sampling without replacement.

The selection reduces to one key cutoff per source, so texts are never sorted or shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.errors import InvalidSettingError
from seriesflow.llm.columns import unique_column_name, unit_hash
from seriesflow.llm.running_totals import with_exclusive_prefix_sums
from seriesflow.session import broadcast_if_small
from seriesflow.sources.tables import materialize

MAX_EPOCHS = 3


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    sources = docs.select("source").distinct()
    numbered = with_exclusive_prefix_sums(
        sources, {"number": F.lit(1)}, [F.col("source").asc_nulls_last()]
    )
    weight = F.lit([float(value) for value in cycle])[
        (F.col("number") % len(cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute each source's `source_size`, `target`, full `epochs`, `cutoff` key and `seed`.

    `docs` needs `doc_id`, `source`, `size` and `quality`. It is read twice, so materialize it first.
    The total budget, `share` times the total size, is split by the `weight` column of `weights`.
    Each target is capped at `max_epochs` times the source size, and any excess is redistributed
    among the other sources by weight.

    A null source forms its own group. Sources without a positive weight get a target of 0, and
    multiple weights for one source are summed. Null or negative sizes count as 0. Empty input
    produces an empty plan.
    """
    if share < 0 or max_epochs < 1:
        raise InvalidSettingError(
            "share must not be negative, and max_epochs at least 1"
        )
    keyed_docs = docs.select(
        "source",
        _non_negative_size().alias("size"),
        _sampling_key(F.lit(seed)).alias("key"),
    )
    targets = materialize(
        _allocate_targets(keyed_docs, weights, share, max_epochs), "targets"
    )

    # Duplicate rows have the same key, so they are selected or skipped together.
    key_sizes = keyed_docs.groupBy("source", "key").agg(F.sum("size").alias("size"))
    cumulative = with_exclusive_prefix_sums(
        key_sizes, {"before": F.col("size")}, ["key"], within=["source"]
    )
    cumulative, allocation = _join_source_row(cumulative, targets)
    # Include the document that crosses the budget only if it brings the total closer to the target.
    budget = allocation["target"] - allocation["epochs"] * allocation["source_size"]
    selected_key = F.when(F.col("before") + F.col("size") / 2 < budget, F.col("key"))
    cutoffs = cumulative.groupBy(allocation.alias("goal")).agg(
        F.max(selected_key).alias("cutoff")
    )
    return materialize(
        cutoffs.select("goal.*", "cutoff", F.lit(seed).alias("seed")), "mix"
    )


def with_copy_counts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each row's number of `copies` in the mix, plus its `source_size` and `target`.

    Documents are never split, so a source misses its target by at most half a document. Documents
    with a null, NaN or non-positive `quality` are sampled last. Keys are derived from `doc_id`,
    `source`, `size` and the seed, so results are deterministic under any partitioning and duplicate
    rows get the same copy count. Existing columns with these three names are replaced; all others
    are preserved.
    """
    joined, source_plan = _join_source_row(docs, plan)
    is_sampled = F.coalesce(
        _sampling_key(source_plan["seed"]) <= source_plan["cutoff"], F.lit(False)
    )
    output_columns = {
        "source_size": source_plan["source_size"],
        "target": source_plan["target"],
        "copies": F.coalesce(source_plan["epochs"], F.lit(0)) + is_sampled.cast("int"),
    }
    return joined.withColumns(output_columns).drop(source_plan)


def explode_copies(docs: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, numbering the copies with a zero-based `epoch`."""
    selected = docs.filter("copies > 0")
    return selected.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _non_negative_size() -> Column:
    return F.greatest(F.col("size").cast("long"), F.lit(0))


def _sampling_key(seed: Column) -> Column:
    weight = F.greatest(
        F.nanvl(F.col("quality").cast("double"), F.lit(0.0)), F.lit(1e-100)
    )
    return -F.log(unit_hash(seed, "doc_id", "source", _non_negative_size())) / weight


def _join_source_row(df: DataFrame, per_source: DataFrame) -> tuple[DataFrame, Column]:
    """Left join `per_source` on `source`, packed into a struct to avoid column name collisions."""
    struct_name = unique_column_name(df, "goal")
    lookup = broadcast_if_small(per_source.select(F.struct("*").alias(struct_name)))
    return df.join(
        lookup, F.col("source").eqNullSafe(F.col(struct_name)["source"]), "left"
    ), F.col(struct_name)


def _allocate_targets(
    docs: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate targets by water-filling: equal size per unit weight, up to each source's capacity.

    Sources saturate in order of capacity per unit weight. Each source yields a candidate level by
    assuming that exactly the sources before it are saturated. The highest one is the true level.
    """
    weight = F.col("weight")
    capacity = max_epochs * F.col("source_size")
    sources = (
        docs.unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.greatest(F.sum(F.nanvl(weight, F.lit(0.0))), F.lit(0.0)).alias("weight"),
        )
        .filter("source_size IS NOT NULL")
    )
    sources = materialize(sources, "sources")
    total_size, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()

    sum_columns = {"full_size": capacity, "full_weight": weight}
    cumulative = with_exclusive_prefix_sums(
        sources.filter(weight > 0), sum_columns, [capacity / weight, "source"]
    )
    remaining_weight = F.greatest(F.lit(total_weight) - F.col("full_weight"), weight)
    candidate_level = (
        share * (total_size or 0) - F.col("full_size")
    ) / remaining_weight
    level = cumulative.agg(F.max(candidate_level)).first()[0] or 0.0

    target = F.least(capacity.cast("double"), level * weight)
    epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0)).cast(
        "int"
    )
    return sources.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )
