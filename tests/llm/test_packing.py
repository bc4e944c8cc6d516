import bisect
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from seriesflow.errors import InvalidSettingError
from seriesflow.llm import packing, queries
from seriesflow.llm.tokenizing import resolve_tokenizer_path
from seriesflow.sources.tables import create_local_df
from tests.comparing import as_tuples
from tests.llm.corpus import NON_UNIQUE_ID_DOCS, create_docs_df


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        i = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(i) if i < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_gapless_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def create_lengths_df(spark, lengths):
    return create_local_df(spark, [(length,) for length in lengths], "length long")


def test_pieces_match_reference_chunking_and_best_fit_sequence_count(
    spark, docs, corpus_dir
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_VOCABULARY))
    expected = []
    for doc in sorted(docs):
        ids = np.array(
            [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for index, start in enumerate(range(0, len(ids), 4_096)):
            piece = ids[start : start + 4_096]
            expected.append((doc.doc_id, index, start, len(piece), zlib.crc32(piece)))

    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    assert sorted(piece[:5] for piece in pieces) == expected
    lengths = [piece.length for piece in pieces]
    assert count_gapless_sequences(pieces, 4_096) == best_fit_decreasing(lengths, 4_096)


LENGTH_DISTRIBUTIONS = {
    "long tail": lambda rng: math.ceil(rng.lognormvariate(4.5, 1)) % 512 + 1,
    "uniform": lambda rng: rng.randint(1, 512),
    "one common length": lambda rng: rng.choice(
        [200, rng.randint(1, 90), rng.randint(1, 300)]
    ),
    "tiny": lambda rng: rng.randint(1, 3),
}


@pytest.mark.parametrize("shape", LENGTH_DISTRIBUTIONS)
def test_multi_range_packing_is_within_one_percent_of_sequential_best_fit(spark, shape):
    rng = random.Random(1)
    lengths = [LENGTH_DISTRIBUTIONS[shape](rng) for _ in range(20_000)]
    pieces = packing.pack_pieces(
        create_lengths_df(spark, lengths), 512, range_pieces=2_000
    ).collect()
    assert Counter(piece.length for piece in pieces) == Counter(lengths)
    baseline_count = best_fit_decreasing(lengths, 512)
    assert count_gapless_sequences(pieces, 512) <= math.ceil(1.01 * baseline_count)


def test_sequences_preserve_tokens_for_null_and_duplicate_doc_ids(
    spark, word_tokenizer
):
    df = create_docs_df(spark, NON_UNIQUE_ID_DOCS, clashing=["length", "ids"])
    pieces_df = packing.split_into_pieces(df, word_tokenizer, end_id=1, capacity=64)
    packed_df = packing.pack_pieces(
        pieces_df.selectExpr("*", "0 AS piece_key", "0 AS offset"), 64
    )
    unpacked = [
        (doc_id, sequence.ids[4 * start : 4 * end])
        for sequence in packing.assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], sequence.length]
        )
    ]
    assert Counter(unpacked) == Counter(as_tuples(pieces_df, "doc_id", "ids"))
    assert pieces_df.filter("piece = 0").count() == len(NON_UNIQUE_ID_DOCS)


def test_leaves_empty_pieces_unassigned_and_rejects_oversized_pieces(spark):
    assert as_tuples(packing.pack_pieces(create_lengths_df(spark, [None, 0]))) == [
        (0, None, None),
        (None, None, None),
    ]
    assert packing.pack_pieces(create_lengths_df(spark, [])).collect() == []
    with pytest.raises(InvalidSettingError):
        packing.pack_pieces(create_lengths_df(spark, [9]), capacity=8)
