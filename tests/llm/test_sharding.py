import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from seriesflow.llm import queries, sharding
from seriesflow.sources.tables import create_local_df
from tests.llm.corpus import index_by_id

DOC_SIZES_SCHEMA = "doc_id long, group string, n_bytes long, n_tokens long"


def total_loads(rows, load_col):
    totals = Counter()
    for row in rows:
        totals[row.shard] += row[load_col] if load_col else 1
    return list(totals.values())


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.usefixtures("many_partitions")
def test_shards_colocate_duplicates_and_balance_bytes(spark, docs, corpus_dir):
    assigned = index_by_id(queries.balanced_shards(spark, corpus_dir))
    shard_by_text, group_bytes = {}, Counter()
    for doc in docs:
        data, row = (doc.text or "").encode(), assigned[doc.doc_id]
        assert (row.size, row.text_crc32) == (len(data) + 16, zlib.crc32(data))
        assert shard_by_text.setdefault(data, row.shard) == row.shard
        group_bytes[data] += row.size
    assert_contiguous_slots(assigned.values())
    assert set(shard_by_text.values()) == set(range(40))
    min_shard_bytes = min(total_loads(assigned.values(), "size"))
    for shard in range(40):
        group_sizes = [
            size for data, size in group_bytes.items() if shard_by_text[data] == shard
        ]
        assert sum(group_sizes) <= 1.25 * max(min_shard_bytes, max(group_sizes))


def test_shards_balance_bytes_tokens_and_row_counts(spark):
    rng = random.Random(5)
    sizes = [int(rng.lognormvariate(7, 1.2)) for _ in range(20_000)]
    rows = [
        (n, str(n), size, size // rng.choice([1, 6])) for n, size in enumerate(sizes)
    ]
    df = create_local_df(spark, rows, DOC_SIZES_SCHEMA)
    assigned = sharding.assign_shards(df, 16, lane_groups=5_000).collect()
    assert len(assigned) == len(rows)
    for column, tolerance in [("n_bytes", 1.01), ("n_tokens", 1.02), (None, 1.02)]:
        assert max(total_loads(assigned, column)) <= tolerance * min(
            total_loads(assigned, column)
        )


def test_shard_bytes_stay_balanced_with_skewed_group(spark):
    rng = random.Random(6)
    rows = [(n, str(n), rng.randint(50, 5_000), 100) for n in range(6_000)]
    rows += [(-n, "empty", 16, 0) for n in range(3_000)]
    assigned = sharding.assign_shards(
        create_local_df(spark, rows, DOC_SIZES_SCHEMA), 8
    ).collect()
    assert max(total_loads(assigned, "n_bytes")) <= 1.02 * min(
        total_loads(assigned, "n_bytes")
    )
    assert_contiguous_slots(assigned)


def test_edge_case_rows_are_all_written_in_slot_order(spark, tmp_path):
    rows = [
        *[(1, "a", 5, 1)] * 2,
        (None, None, None, None),
        (2, None, -4, 0),
        (3, "b", 5, 1),
    ]
    df = create_local_df(spark, rows, DOC_SIZES_SCHEMA).selectExpr(
        "*", "'x' AS shard", "'x' AS placed_group"
    )
    written = sharding.write_shards(
        sharding.assign_shards(df, 2), str(tmp_path)
    ).collect()
    assert Counter(row[:4] for row in written) == Counter(rows)
    for shard_dir in tmp_path.glob("shard=*"):
        files = sorted(shard_dir.glob("*.parquet"))
        slots = [
            slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_empty_input_returns_no_rows(spark):
    assert (
        sharding.assign_shards(
            create_local_df(spark, [], DOC_SIZES_SCHEMA), 3
        ).collect()
        == []
    )
