from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from burstlens.llm.packing import (
    Packing,
    assemble_sequences,
    balance_steps,
    fill_windows,
    pack_documents,
)
from burstlens.llm.tokenizing import tokenizer_path
from burstlens.session import materialize
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, documents, library_ids, prose
from tests.rows import collect_tuples

BYTE_BPE_TOKENIZER = "byte_bpe_50k.json"
PACKING = Packing(tiers=(64, 128, 256), step_tokens=1024, slack=2, group_bytes=2**19)
TEXTS = [*EDGE_CASE_TEXTS, LONG_TEXT, *(prose(n, 1 + n * n % 47) for n in range(1500))]


def pack(docs):
    return pack_documents(docs, tokenizer_path(BYTE_BPE_TOKENIZER), 0, PACKING)


@pytest.fixture(scope="module")
def pieces(spark):
    return materialize(pack(documents(spark, TEXTS)))


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 256), min_size=1, max_size=200))
def test_packs_each_token_once_and_only_last_window_may_exceed_slack(lengths):
    windows = list(fill_windows(lengths, PACKING))
    pieces = [piece for window in windows for piece in window.pieces]
    packed_positions = sorted(
        (row, start + n) for length, row, start in pieces for n in range(length)
    )
    assert packed_positions == [
        (row, n) for row, length in enumerate(lengths) for n in range(length)
    ]
    gaps = [
        (window.tier, window.tier - sum(piece.length for piece in window.pieces))
        for window in windows
    ]
    assert all(gap == 0 or (tier == 256 and gap > 0) for tier, gap in gaps)
    assert all(gap <= PACKING.slack for _, gap in gaps[:-1])


def test_fills_gaps_with_whole_pieces_from_shorter_tiers_before_splitting():
    windows = fill_windows([200, 100, 56, 40, 30, 22], PACKING)
    assert [
        (window.tier, [piece[:2] for piece in window.pieces]) for window in windows
    ] == [
        (256, [(200, 0), (56, 2)]),
        (128, [(100, 1), (22, 5), (6, 4)]),
        (64, [(40, 3), (24, 4)]),
    ]


def test_steps_group_windows_by_tier_and_similar_cost():
    windows = fill_windows([256, 200, 56] * 4 + [64] * 16, PACKING)
    steps = [
        Counter((w.tier, w.cost) for w in step) for step in balance_steps(windows, 1024)
    ]
    assert steps == [{(256, 256**2): 4}, {(256, 200**2 + 56**2): 4}, {(64, 64**2): 16}]


def test_pieces_reassemble_into_original_documents(pieces):
    reassembled = defaultdict(list)
    for doc_id, start, length, doc_tokens, ids in collect_tuples(
        pieces, "doc_id", "start", "length", "doc_tokens", "ids"
    ):
        assert (start, 4 * length) == (len(reassembled[doc_id, doc_tokens]), len(ids))
        reassembled[doc_id, doc_tokens] += np.frombuffer(ids, "<u4").tolist()
    expected = [[*library_ids(BYTE_BPE_TOKENIZER, text), 0] for text in TEXTS]
    assert reassembled == {
        (doc_id, len(ids)): ids for doc_id, ids in enumerate(expected)
    }


def test_sequences_are_contiguous_nearly_full_and_cover_all_tiers(pieces):
    pieces_by_sequence = defaultdict(list)
    for sequence_id, *piece in collect_tuples(pieces, "sequence_id", "offset", "ids"):
        pieces_by_sequence[sequence_id].append(piece)
    sequences = assemble_sequences(pieces, pad_id=9).collect()
    assert len(sequences) == len(pieces_by_sequence)
    for row in sequences:
        offsets, ids = zip(*pieces_by_sequence[row.sequence_id])
        assert list(offsets) == [0, *accumulate(row.lengths)][:-1]
        assert row.ids == b"".join(ids) + b"\x09\0\0\0" * (row.tier - sum(row.lengths))
    assert {row.tier for row in sequences} == set(PACKING.tiers)
    assert sum(sum(row.lengths) for row in sequences) > 0.99 * sum(
        row.tier for row in sequences
    )


def test_long_document_spans_groups_and_packing_is_independent_of_partitioning(
    spark, pieces
):
    long_doc_df = pieces.filter(f"doc_id = {len(EDGE_CASE_TEXTS)}")
    assert long_doc_df.selectExpr("shiftright(sequence_id, 24)").distinct().count() > 4
    assert collect_tuples(
        pack(documents(spark, TEXTS, partitions=1))
    ) == collect_tuples(pieces)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    packed_df = pack(documents(spark, [(1, "a"), (1, "a"), (None, None)]))
    assert collect_tuples(packed_df, "doc_id", "length", "offset") == [
        (None, 1, 4),
        (1, 2, 0),
        (1, 2, 2),
    ]
    assert pack(documents(spark, [])).isEmpty()
