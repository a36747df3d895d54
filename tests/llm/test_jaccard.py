"""Compare the Jaccard join's pairs and groups with a brute-force all-pairs reference."""

import random
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    table,
    add_conflicting_columns,
    words,
)
from tillcast.llm import jaccard, trie
from tillcast.llm.batches import offsets
from tillcast.llm.components import connected_components
from tillcast.llm.jaccard import (
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from tillcast.llm.shingles import FAN_OUT, plan_aggregation_levels, build_ordered_sets
from tillcast.llm.tables import scratch_tables


def build_shingle_set(text: str | None, n: int) -> frozenset:
    tokens = (text or "").encode().lower().split()
    n_shingles = max(len(tokens) - n + 1, bool(tokens))
    return frozenset(tuple(tokens[i : i + n]) for i in range(n_shingles))


def similar_pairs_reference(
    sets: list[frozenset], percent: int
) -> dict[tuple[int, int], tuple[int, int]]:
    return {
        (a, b): (len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }


def connected_components_reference(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    roots = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted([roots[a], roots[b]])
        roots = [low if root == high else root for root in roots]
    return roots


def make_near_duplicate_corpus(seed: int) -> list[str | None]:
    """Generate exact and near duplicates, edit chains, shared passages and tiny-vocabulary texts."""
    rng = random.Random(seed)
    passage, texts = words(rng, 60), []
    for size in (2, 3, 10, 40):
        original = words(rng, rng.randint(40, 120)) + rng.choice([[], passage])
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(size)
        ]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], rng.randint(1, 3)))
    texts += [passage + words(rng, rng.randint(0, 14)) for _ in range(30)]
    texts += [rng.choices("ab", k=rng.randint(1, 25)) for _ in range(50)]
    corpus = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    return rng.sample(corpus, len(corpus))


SMALL_SETS = st.lists(
    st.tuples(st.frozensets(st.integers(0, 7), min_size=1), st.integers(0, 3)),
    min_size=1,
)


@settings(deadline=None, max_examples=300)
@given(SMALL_SETS, SMALL_SETS, st.integers(1, 100), st.sampled_from([1, 20, 10**6]))
def test_trie_search_does_not_prune_similar_sets(indexed, probes, percent, max_cells):
    def total_weight(elements: Iterable[int]) -> int:
        return sum(1 + element % 3 for element in elements)

    def to_weighted_sets(sets: list) -> trie.WeightedSets:
        flat = np.array([element for shared, _ in sets for element in sorted(shared)])
        sizes = np.array([total_weight(shared) + n_unique for shared, n_unique in sets])
        bounds = offsets([len(shared) for shared, _ in sets])
        return trie.WeightedSets(
            sizes, bounds, flat // 2, flat % 2 - 10 * (flat // 2), 1 + flat % 3
        )

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(trie, "MAX_CELLS", max_cells)
        results = list(
            trie.SetTrie(to_weighted_sets(indexed), percent).search(
                to_weighted_sets(probes)
            )
        )
    assert sorted((i, *hit) for i, *hits in results for hit in zip(*hits)) == [
        (i, j, total_weight(a & b))
        for i, (a, a_unique) in enumerate(indexed)
        for j, (b, b_unique) in enumerate(probes)
        if 100 * total_weight(a & b)
        >= percent * (total_weight(a | b) + a_unique + b_unique)
    ]


@pytest.mark.parametrize("fan_out", [1_024, 3])
def test_ordered_sets_preserve_sizes_and_overlaps(spark, fan_out):
    texts = make_near_duplicate_corpus(11)
    expected = [build_shingle_set(text, 4) for text in texts]
    with scratch_tables(spark) as store:
        sets = build_ordered_sets(documents(spark, texts), 4, store, 5_000, fan_out)
        rows = sorted(sets.collect(), key=lambda row: row.doc_id)
        disjoint_sets = build_ordered_sets(
            documents(spark, ["a b", "c d", None]), 1, store, 1, fan_out
        )
        assert [row.elements for row in disjoint_sets.collect()] == [[]] * 3
    assert [row.n_shingles for row in rows] == list(map(len, expected))
    assert all(row.elements == sorted(row.elements) for row in rows)
    weights = [{element.id: element.weight for element in row.elements} for row in rows]
    for a, b in combinations(range(len(texts)), 2):
        shared = weights[a].items() & weights[b].items()
        assert sum(weight for _, weight in shared) == len(expected[a] & expected[b])


def test_counts_a_few_thousand_buckets_without_materializing_shingles(spark):
    texts = make_near_duplicate_corpus(11)
    materialized = []
    bucket_bytes = sum(len(text or "") for text in texts) // (2 * FAN_OUT)

    def spy_store(df):
        materialized.append(df)
        return df

    sets = build_ordered_sets(documents(spark, texts), 4, spy_store, bucket_bytes)
    assert not materialized
    expected = [build_shingle_set(text, 4) for text in texts]
    doc_freq = Counter(shingle for shingles in expected for shingle in shingles)
    rows = sorted(sets.collect(), key=lambda row: row.doc_id)
    assert [(row.n_shingles, sum(e.weight for e in row.elements)) for row in rows] == [
        (len(shingles), sum(doc_freq[shingle] > 1 for shingle in shingles))
        for shingles in expected
    ]


def test_aggregation_levels_bound_bucket_fan_in_for_hot_shingle():
    assert [
        len(plan_aggregation_levels(n, FAN_OUT)) for n in (1, 1_024, 1_025, 12_500_000)
    ] == [1, 1, 2, 3]
    senders, hot_shingle = range(8_000), np.array([2**63 + 12_345], np.uint64)
    for level in plan_aggregation_levels(2_000, 16):
        fan_in = Counter(level.divide(sender, hot_shingle)[0][0] for sender in senders)
        assert max(fan_in.values()) <= 8 * 16
        senders = list(fan_in)
    assert len(senders) == 1


@pytest.mark.parametrize(
    "n, percent, block_sets", [(4, 85, 512), (5, 80, 3), (2, 90, 1)]
)
def test_groups_match_reference(spark, monkeypatch, n, percent, block_sets):
    monkeypatch.setattr(jaccard, "LANE_VISITORS", 2 * block_sets)
    texts = make_near_duplicate_corpus(percent)
    edges = similar_pairs_reference(
        [build_shingle_set(text, n) for text in texts], percent
    )
    groups = group_near_duplicates(documents(spark, texts), n, percent, block_sets)
    actual = [row.component_id for row in groups.orderBy("doc_id").collect()]
    assert actual == connected_components_reference(len(texts), edges)


def test_equivalence_class_pairs_match_reference(spark):
    texts = make_near_duplicate_corpus(12)
    sets = [build_shingle_set(text, 5) for text in texts]
    class_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    edges = similar_pairs_reference(sets, 80).items()
    expected = [(*pair, *sizes) for pair, sizes in edges if set(pair) <= set(class_ids)]
    pairs, membership = find_similar_pairs(documents(spark, texts), block_sets=4)
    assert sorted(map(tuple, pairs.collect())) == expected
    assert sorted(map(tuple, membership.collect())) == list(enumerate(class_ids))


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_numbered_text(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(count))

    long_text = make_numbered_text("c", 300_000)
    texts = [
        make_numbered_text("a", 17),
        make_numbered_text("a", 20),
        make_numbered_text("b", 849),
        make_numbered_text("b", 1000),
    ]
    texts += [
        long_text,
        f"{long_text} the end",
        f"{long_text} {make_numbered_text('d', 60_000)}",
    ]
    groups = group_near_duplicates(documents(spark, texts), 1, 85).orderBy("doc_id")
    assert [row.component_id for row in groups.collect()] == [0, 0, 2, 3, 4, 4, 6]


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(13)
    original_search = jaccard._search
    probe_counts = []
    original = words(rng, 150)

    def spy_search(members, probes, *args):
        probe_counts.append(probes.count())
        return original_search(members, probes, *args)

    monkeypatch.setattr(jaccard, "_search", spy_search)
    texts = [" ".join(apply_random_edits(rng, original, 1)) for _ in range(1_000)]
    groups = group_near_duplicates(documents(spark, texts), block_sets=50)
    assert {row.component_id for row in groups.collect()} == {0}
    assert sum(probe_counts) < 3 * len(texts)


def test_connected_components_handles_long_paths_hubs_and_self_loops(spark):
    rng = random.Random(14)
    shuffled = rng.sample(range(100, 200), 100)
    edges = [*zip(range(99), range(1, 100)), *zip(shuffled, shuffled[1:]), (400, 400)]
    edges += [(299, node) for node in range(200, 299)] * 2
    edges += [tuple(rng.sample(range(300, 400), 2)) for _ in range(50)]
    with scratch_tables(spark) as store:
        roots = connected_components(
            table(spark, "a long, b long", edges), store
        ).collect()
    expected = [
        pair
        for pair in enumerate(connected_components_reference(401, edges))
        if pair[0] != pair[1]
    ]
    assert sorted(map(tuple, roots)) == expected


def test_handles_nulls_duplicates_column_conflicts_and_empty_input(spark):
    texts = ["a b", "a b", "A  B", "a b", None, ""]
    ids = [-5, -5, 2**62, None, 3, 4]
    docs = add_conflicting_columns(
        documents(spark, texts, ids), "set_id node block component_id count"
    )
    groups = group_near_duplicates(docs).orderBy("doc_id").collect()
    expected = [
        (None, 1, None),
        (-5, 1, -5),
        (-5, 1, -5),
        (3, 0, 3),
        (4, 0, 4),
        (2**62, 1, -5),
    ]
    assert list(map(tuple, groups)) == expected
    deduplicated_df = drop_near_duplicates(docs).orderBy("doc_id")
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in deduplicated_df.collect()] == [None, -5, 3, 4]
    assert group_near_duplicates(documents(spark, [])).collect() == []
