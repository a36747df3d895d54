"""Tests for sequence packing: token preservation, capacity limits and optimality bounds."""

import random
from itertools import accumulate
from math import ceil
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    get_query_plan,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support.plain import group_rows_by
from tillcast.llm import tables
from tillcast.llm.bins import best_fit_decreasing, lower_bound
from tillcast.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tillcast.sources.workspace import get_shared_folder


def decode_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def find_optimal_bin_count(lengths: list[int], capacity: int) -> int:
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted([*loads[:i], load + length, *loads[i + 1 :]]))
            for loads in packings
            for i, load in enumerate([*loads, 0])
            if load + length <= capacity
        }
    return min(map(len, packings))


def validate_sequences(rows: list, capacity: int) -> dict:
    sequences = group_rows_by(sorted(rows, key=lambda row: row.offset), "sequence_id")
    for pieces in sequences.values():
        boundaries = [0, *accumulate(row.length for row in pieces)]
        assert [row.offset for row in pieces] == boundaries[:-1] and boundaries[
            -1
        ] <= capacity
    return sequences


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 40), st.lists(st.integers(0, 1000), min_size=1, max_size=8))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(capacity, draws):
    lengths = [1 + draw % capacity for draw in draws]
    loads = np.bincount(best_fit_decreasing(np.array(lengths), capacity), lengths)
    assert (
        lower_bound(np.array(lengths), capacity)
        <= find_optimal_bin_count(lengths, capacity)
        <= len(loads)
    )

    expected_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in expected_loads if load + length <= capacity), default=0
        )
        if best_load:
            expected_loads.remove(best_load)
        expected_loads.append(best_load + length)
    assert sorted(loads) == sorted(expected_loads)


@pytest.mark.parametrize(
    "lengths, bound", [([34] * 9, 5), ([51] * 4, 4), ([80] * 3 + [25] * 5, 5)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bound):
    assert lower_bound(np.array(lengths), 100) == bound > ceil(sum(lengths) / 100)


def test_documents_round_trip_through_packed_sequences(
    spark, tokenizer, tokenizer_file
):
    rng = random.Random(3)
    boundary_texts = [" a" * n for n in (62, 63, 64, 127, 128)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *[generate_text(rng, rng.randint(1, 9)) for _ in range(60)],
    ]
    texts.append(generate_text(rng, 5_000))
    packed_df = pack_pieces(
        tokenize_and_split(documents(spark, texts), tokenizer_file, 64), 64, 20
    )
    rows = packed_df.orderBy("doc_id", "piece").collect()
    validate_sequences(rows, 64)

    sequences = {
        row.sequence_id: decode_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    pieces_by_doc = group_rows_by(rows, "doc_id")
    for doc_id, text in enumerate(texts):
        pieces, ids = pieces_by_doc[doc_id], []
        for piece_index, row in enumerate(pieces):
            assert (row.piece, row.start) == (piece_index, len(ids))
            ids += sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(row.length == 64 for row in pieces[1:])


def test_exchanges_reduce_sequence_count_of_partitioned_packing(spark):
    # Best-fit pairs the 40s, wasting capacity that 40 + 30 + 30 would fill.
    lengths_df = table(spark, "length int", [(40,), (30,), (30,), (24,), (7,)] * 600)

    def count_sequences(max_exchanges: int) -> int:
        rows = pack_pieces(lengths_df, 100, 60, max_exchanges).collect()
        assert len(rows) == 3000
        return len(validate_sequences(rows, 100))

    assert count_sequences(4) < count_sequences(0)


def test_packing_is_certified_only_when_it_meets_lower_bound(spark):
    def get_certified_flags(*lengths: int) -> set[bool]:
        packed_df = pack_pieces(table(spark, "length int", zip(lengths)), 100)
        return {row.certified for row in packed_df.collect()}

    assert get_certified_flags(34, 34, 34, 34, 34) == {True}
    assert get_certified_flags(40, 40, 30, 30, 30, 30) == {False}


def test_handles_edge_case_inputs(spark, tokenizer_file):
    docs_df = add_conflicting_columns(
        documents(spark, ["a", "a", None], [1, 1, None]), "piece length ids"
    )
    pieces_df = tokenize_and_split(docs_df, tokenizer_file)
    packed_rows = pack_pieces(
        add_conflicting_columns(pieces_df, "key offset gap partition sequence_id")
    ).collect()
    assert len(validate_sequences(packed_rows, 2048)) == 1
    assert sorted(row.length for row in packed_rows) == [1, 2, 2]
    assert {row.key for row in packed_rows} == {"mine"}

    invalid_df = pack_pieces(table(spark, "length int", [(None,), (0,), (2049,)]))
    assert [row.sequence_id for row in invalid_df.collect()] == [None] * 3
    assert (
        pack_pieces(tokenize_and_split(documents(spark, []), tokenizer_file)).collect()
        == []
    )


def test_materialized_pieces_are_cleaned_up_with_temporary_results(spark):
    def list_scratch_paths() -> set[Path]:
        return set(Path(get_shared_folder(spark)).glob("tillcast-*"))

    pieces_df = table(spark, "length int", [(60,), (40,)])
    initial_paths = list_scratch_paths()
    with tables.passing_results(spark):
        assert sorted(row.offset for row in pack_pieces(pieces_df, 100).collect()) == [
            0,
            60,
        ]
        assert list_scratch_paths() > initial_paths
    assert list_scratch_paths() == initial_paths
    assert pack_pieces(pieces_df, 100).count() == 2


def test_placements_use_hash_join_only_within_size_limit(spark, monkeypatch):
    pieces_df = table(spark, "length int", [(60,), (40,), (70,)])
    hash_join_df = pack_pieces(pieces_df, 100)
    monkeypatch.setattr(tables, "MAX_HASHED_BYTES", 0)
    merge_join_df = pack_pieces(pieces_df, 100)
    assert "ShuffledHashJoin" in get_query_plan(
        hash_join_df
    ) and "SortMergeJoin" in get_query_plan(merge_join_df)
    assert sorted(hash_join_df.collect()) == sorted(merge_join_df.collect())
