"""Tests for SimHash grouping against a brute-force reference, on synthetic texts and fingerprints."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    table,
    add_conflicting_columns,
    words,
)
from tests.llm.plain import split_into_words
from tests.support.plain import group_rows_by
from tillcast.llm.components import connected_components
from tillcast.llm.jobs import simhash_duplicates
from tillcast.llm.simhash import (
    add_fingerprints,
    assign_lsh_buckets,
    drop_simhash_duplicates,
    extend_simhash_groups,
    group_by_simhash,
    find_spanning_edges,
    find_candidate_tile_pairs,
)
from tillcast.llm.tables import read_table, scratch_tables


def fingerprint(text: str | None, n: int = 3) -> int:
    tokens = [word.encode().lower() for word in split_into_words(text)]
    starts = range(max(len(tokens) - n + 1, bool(tokens)))
    hashes = [
        xxh64_intdigest(b" ".join(tokens[start : start + n]), 42) for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(fingerprints: dict[int, int], radius: int = 3) -> dict[int, int]:
    """Map each key to the smallest key in its connected component by comparing all pairs."""
    groups = {key: {key} for key in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            (fingerprints[a] ^ fingerprints[b]) % 2**64
        ).bit_count() <= radius and groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return {key: min(members) for key, members in groups.items()}


def make_clustered_fingerprints(rng: random.Random) -> list[int]:
    """Generate signed fingerprints: singletons, a long chain and a dense cluster varying in ten bits."""
    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    for _ in range(60):
        flipped_bits = rng.sample(range(64), rng.randint(2, 4))
        fingerprints.append(fingerprints[-1] ^ sum(1 << bit for bit in flipped_bits))
    varying_bits = [63, *rng.sample(range(63), 9)]
    fingerprints += [
        fingerprints[0] ^ sum(rng.getrandbits(1) << bit for bit in varying_bits)
        for _ in range(400)
    ]
    return sorted(
        {(fp + 2**63) % 2**64 - 2**63 for fp in [*fingerprints, 0, 7, 2**64 - 1]}
    )


@pytest.mark.parametrize("shingle_words", [1, 3, 5])
def test_fingerprints_match_reference_implementation(spark, shingle_words):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "la " * 700,
        generate_text(rng, 5),
        generate_text(rng, 3_000),
    ]
    for row in add_fingerprints(documents(spark, texts), shingle_words).collect():
        assert row.fingerprint % 2**64 == fingerprint(row.text, shingle_words)


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    result_df = add_fingerprints(documents(spark, [" ONE\ttwo  Ü\n"]))
    assert (
        result_df.filter(F.col("fingerprint") == F.xxhash64(F.lit("one two Ü"))).count()
        == 1
    )


def test_tile_pairs_are_pruned_only_beyond_radius():
    bit_counts = np.array([10, 20, 23, 23, 24, 26, 30], np.uint8)
    pairs = {
        (low.start // 2, high.start // 2)
        for low, high in find_candidate_tile_pairs(bit_counts, 3, 2)
    }
    assert pairs == {(0, 0), (0, 1), (1, 1), (1, 2), (2, 2), (3, 3)}


@pytest.mark.parametrize(
    "radius, pool_size", [(3, 10_000), (3, 40), (1, 300), (0, 300)]
)
def test_spanning_edges_yield_same_components_as_brute_force(spark, radius, pool_size):
    fingerprints = make_clustered_fingerprints(random.Random(2))
    fingerprints_df = table(spark, "fingerprint bigint", zip(fingerprints))
    with scratch_tables(spark) as store:
        edges_df = find_spanning_edges(fingerprints_df, radius, pool_size, store)
        roots = dict(connected_components(edges_df, store).collect())
    assert {fp: roots.get(fp, fp) for fp in fingerprints} == components(
        dict(zip(fingerprints, fingerprints)), radius
    )


def test_bucket_size_is_bounded_for_dense_cluster(spark):
    fingerprints_df = table(
        spark, "fingerprint bigint", zip(make_clustered_fingerprints(random.Random(3)))
    )
    with scratch_tables(spark) as store:
        bucketed_rows = assign_lsh_buckets(fingerprints_df, 3, 50, store).collect()
    assert max(map(len, group_rows_by(bucketed_rows, "bucket").values())) <= 50


def test_groups_only_near_duplicates(spark):
    rng = random.Random(4)
    original = words(rng, 3_000)
    copies = [
        " ".join(apply_random_edits(rng, original, n_edits))
        for n_edits in (0, 0, 1, 1, 2, 40, 900)
    ]
    texts = [
        *[generate_text(rng, 9) for _ in range(20)],
        *copies,
        copies[0].upper(),
        *EDGE_CASE_TEXTS,
    ]
    expected = components(dict(enumerate(map(fingerprint, texts))))
    docs_df = documents(spark, texts)
    assert dict(group_by_simhash(docs_df).drop("fingerprint").collect()) == expected
    assert [expected[doc_id] for doc_id in (19, 21, 22, 26, 27, 29)] == [
        19,
        20,
        20,
        26,
        20,
        28,
    ]
    deduplicated_rows = drop_simhash_duplicates(docs_df).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == sorted(
        set(expected.values())
    )


def test_handles_duplicate_rows_null_ids_column_conflicts_and_empty_input(spark):
    texts = ["same old text"] * 4 + ["nameless and alone"]
    ids = [5, 5, 2, None, None]
    docs_df = add_conflicting_columns(
        documents(spark, texts, ids), "fingerprint component_id row_id root"
    )
    actual = (
        group_by_simhash(docs_df)
        .orderBy("doc_id", "component_id")
        .drop("fingerprint")
        .collect()
    )
    assert list(map(tuple, actual)) == [(None, None), (None, 2), (2, 2), (5, 2), (5, 2)]
    assert group_by_simhash(documents(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    fingerprints = {doc.doc_id: fingerprint(doc.text) for doc in docs}
    expected = [
        (key, f"{fingerprints[key]:016x}", root)
        for key, root in sorted(components(fingerprints).items())
    ]
    assert (
        sorted(map(tuple, simhash_duplicates(spark, sample_dir).collect())) == expected
    )
    assert any(doc_id != root for doc_id, _, root in expected)


def test_incremental_grouping_matches_brute_force(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    expected = components(
        {doc.doc_id: fingerprint(doc.text) for doc in docs_df.collect()}
    )
    existing_df = docs_df.filter("doc_id % 3 != 0")
    new_df = docs_df.filter("doc_id % 3 = 0")
    result_df = extend_simhash_groups(group_by_simhash(existing_df), new_df)
    assert sorted(map(tuple, result_df.drop("fingerprint").collect())) == sorted(
        expected.items()
    )


def test_new_document_merges_existing_groups_and_unchanged_buckets_are_skipped(spark):
    # Null text has fingerprint 0, which is at Hamming distance 3 from both 0o7 and 0o70.
    rows = [(4, 0o7, 4), (5, 0o707, 4), (6, 0o70, 6), (8, -1, 8), (9, -2, 8)]
    rows.append((None, 0x0F0F_0F0F_0F0F_0F0F, None))
    groups_df = table(
        spark, "doc_id bigint, fingerprint bigint, component_id bigint", rows
    )
    new_df = add_conflicting_columns(
        documents(spark, [None, None], [7, 7]), "earlier fingerprint component_id"
    )
    actual = extend_simhash_groups(groups_df, new_df).orderBy("doc_id").collect()
    assert [row.component_id for row in actual] == [None, 4, 4, 4, 4, 4, 8, 8]
    assert set(
        map(tuple, extend_simhash_groups(groups_df, new_df.limit(0)).collect())
    ) == set(rows)

    with scratch_tables(spark) as store:
        candidate_rows = assign_lsh_buckets(
            groups_df, 3, 50, store, F.col("doc_id") == 9
        ).collect()
    assert {row.doc_id for row in candidate_rows} == {8, 9}
