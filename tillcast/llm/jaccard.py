"""Exact Jaccard self-join on word shingles, using prefix tries over size-bounded blocks of sets.

Prefix filtering relies on two similar sets sharing an element in their prefixes. Each candidate set
is indexed in the trie of exactly one block, usually alongside similar sets, and probes the other
blocks that contain one of its prefix elements.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.batches import map_batches, offsets, find_run_starts
from tillcast.llm.components import connected_components
from tillcast.llm.shingles import build_ordered_sets
from tillcast.llm.tables import Store, scratch_tables, exclude_documents
from tillcast.llm.trie import WeightedSets, SetTrie
from tillcast.operators.skew import salted_join
from tillcast.sources.workspace import checkpoint_reliably

SHINGLE_WORDS = 5
PERCENT = 80

# Approximate upper limits on the number of sets and elements per block.
BLOCK_SETS = 512
BLOCK_ELEMENTS = 500_000

# A MinHash bucket (`home`) is considered small if it fills less than this fraction of a block.
SMALL_HOME = 0.5

# Target number of probes per task for one block. Blocks with more are salted into lanes.
LANE_VISITORS = 1_024

LINKS_PER_BATCH = 10_000


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Group near-duplicate documents into connected components by Jaccard similarity.

    Returns `doc_id`, `n_shingles` and `component_id` (the component's minimum `doc_id`) per row.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's set is the distinct
    shingles of its full text, or a single shingle of all its words if it is too short. Two documents
    share an edge if their intersection is at least `percent` percent of their union (inclusive).

    The components are exact, but large duplicate groups are never compared pairwise. The first pass
    joins each block with its own sets and one anchor set per prefix element, which connects the
    blocks of a group. The second pass probes only with sets that still share a prefix element with
    another component.

    Null or blank text has an empty set and no edges. A row with a null `doc_id` has no edges and a
    null component. Rows with the same `doc_id` are one node, but each produces an output row. Other
    columns are dropped, and empty input returns an empty DataFrame.
    """
    _validate_params(shingle_words, percent)
    with scratch_tables(docs.sparkSession) as store:
        sets = store(build_ordered_sets(docs, shingle_words, store))
        members = store(
            _assign_blocks(_filter_candidate_sets(sets, percent), block_sets, store)
        )

        probes = members.select("set_id", "block").union(
            _build_anchor_probes(members, percent, store)
        )
        initial_components = connected_components(
            _find_spanning_edges(members, probes, percent), store
        )
        members = store(_relabel_nodes(members, initial_components))

        probes = store(_build_remaining_probes(members, percent, store))
        merged_components = connected_components(
            _find_spanning_edges(members, probes, percent), store
        )
        doc_nodes = sets.select(
            "doc_id", "n_shingles", "set_id", F.col("doc_id").alias("node")
        )
        doc_nodes = _relabel_nodes(
            _relabel_nodes(doc_nodes, initial_components), merged_components
        )
        return checkpoint_reliably(
            doc_nodes.selectExpr("doc_id", "n_shingles", "node AS component_id")
        )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
    block_sets: int = BLOCK_SETS,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of equivalence classes, and the document-to-class mapping.

    Documents with identical sets form a class, identified by its minimum `doc_id`. The first
    DataFrame has class pairs `a` < `b` with their `intersection` and `union` sizes. The second maps
    each `doc_id` to its `class_id`. The output is quadratic in the number of near duplicates of a
    text, so prefer `group_near_duplicates` unless the pairs are needed. Similarity and edge cases
    are handled as in that function.
    """
    _validate_params(shingle_words, percent)
    with scratch_tables(docs.sparkSession) as store:
        sets = store(build_ordered_sets(docs, shingle_words, store))
        content_hash = F.when(
            _shared_shingle_count() == F.col("n_shingles"), F.xxhash64("elements")
        )
        keyed_sets = _filter_candidate_sets(sets, percent).withColumn(
            "content", F.coalesce(content_hash, "set_id")
        )
        representatives = keyed_sets.groupBy("content").agg(
            F.min(F.struct("doc_id", "set_id")).alias("first")
        )
        set_classes = store(
            salted_join(keyed_sets, representatives, "content", "set_id")
        )

        members = store(
            _assign_blocks(
                set_classes.filter("set_id = first.set_id"), block_sets, store
            )
        )
        probes = members.select("set_id", "block").union(
            _build_remaining_probes(members, percent, store)
        )
        pairs = _search(
            members,
            probes,
            percent,
            _find_pair_edges,
            ["a", "b", "intersection", "union"],
        )
        membership = sets.join(
            set_classes.select("set_id", "first"), "set_id", "left"
        ).select("doc_id", F.coalesce("first.doc_id", "doc_id").alias("class_id"))
        return checkpoint_reliably(
            pairs.filter("a < b").distinct()
        ), checkpoint_reliably(membership)


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the document with the minimum `doc_id` in each near-duplicate group, with all columns.

    Rows with the same `doc_id` (including null) and `text` are deduplicated.
    """
    groups = group_near_duplicates(docs, **options)
    deduplicated = exclude_documents(docs, groups.filter("doc_id != component_id"))
    ids_are_unique = groups.groupBy("doc_id").count().filter("count > 1").isEmpty()
    return (
        deduplicated
        if ids_are_unique
        else deduplicated.dropDuplicates(["doc_id", "text"])
    )


def _validate_params(shingle_words: int, percent: int) -> None:
    if shingle_words < 1 or not 1 <= percent <= 100:
        raise ValueError("shingle_words must be at least 1, and percent from 1 to 100")


def _shared_shingle_count() -> Column:
    return F.get("elements", 0).remaining


def _filter_candidate_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Keep sets with enough shared shingles to reach the threshold. This prunes most documents."""
    has_enough_shared = 100 * _shared_shingle_count() >= percent * F.col("n_shingles")
    return sets.filter(F.col("doc_id").isNotNull() & has_enough_shared)


def _assign_blocks(sets: DataFrame, block_sets: int, store: Store) -> DataFrame:
    """Assign each set a `block` by bucketing on two MinHash values, splitting oversized buckets.

    Any partitioning would give the same edges, but this one avoids cross-block probes for most sets.
    Small buckets with the same median element, such as variants of one template, are colocated,
    since each would otherwise be probed by all the others.
    """

    def min_hash(seed: int) -> Column:
        def weighted_hash(element: Column) -> Column:
            uniform = (
                F.shiftrightunsigned(F.xxhash64(element.id, F.lit(seed)), 11) + 1
            ) / 2**53
            return F.struct(-F.log(uniform) / element.weight, element.id.alias("id"))

        return F.array_min(F.transform("elements", weighted_hash)).id

    bucketed_sets = sets.withColumn("home", F.xxhash64(min_hash(0), min_hash(1)))
    load = F.greatest(
        F.count("*") / block_sets, F.sum(F.size("elements")) / BLOCK_ELEMENTS
    )
    median_element = F.expr(
        "filter(elements, e -> 2 * e.remaining > elements[0].remaining)"
    )
    median_element = F.max(F.element_at(median_element, -1).id).alias("middle")
    buckets = bucketed_sets.groupBy("home").agg(load.alias("load"), median_element)
    group_key = F.when(F.col("load") < SMALL_HOME, F.col("middle")).otherwise(
        F.col("home")
    )
    buckets = store(buckets.withColumn("estate", group_key))
    block_counts = buckets.groupBy("estate").agg(F.ceil(F.sum("load")).alias("blocks"))
    buckets = salted_join(buckets, block_counts, "estate", "home")
    partition_key = F.when(F.col("load") < SMALL_HOME, F.col("home")).otherwise(
        F.col("set_id")
    )
    block = F.xxhash64("estate", F.pmod(F.xxhash64(partition_key), "blocks"))
    return salted_join(bucketed_sets, buckets, "home", "set_id").select(
        "set_id",
        F.col("doc_id").alias("node"),
        "n_shingles",
        "elements",
        block.alias("block"),
    )


def _explode_prefixes(members: DataFrame, percent: int) -> DataFrame:
    """Return one row per prefix `element`, i.e. each possible first match with a similar set.

    `reach` is the maximum size of a similar set whose first match is that element.
    """
    size = F.col("n_shingles")
    prefix = F.filter(
        "elements", lambda element: 100 * element.remaining >= percent * size
    )
    return members.select("set_id", "node", "block", size, F.inline(prefix)).select(
        "set_id",
        "node",
        "block",
        size,
        F.col("id").alias("element"),
        F.expr(f"({100 + percent} * remaining) div {percent} - n_shingles").alias(
            "reach"
        ),
    )


def _aggregate_block_bounds(prefixes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the minimum set size and maximum `reach` per prefix element and block."""
    return prefixes.groupBy("element", F.col("block").alias("host")).agg(
        F.min("n_shingles").alias("min_size"),
        F.max("reach").alias("max_reach"),
        *extra_aggs,
    )


def _prune_probes(candidates: DataFrame) -> DataFrame:
    """Return the distinct cross-block probes that satisfy the size bounds on both sides."""
    within_bounds = candidates.filter(
        "host != block AND min_size <= reach AND n_shingles <= max_reach"
    )
    return within_bounds.select("set_id", F.col("host").alias("block")).distinct()


def _build_anchor_probes(members: DataFrame, percent: int, store: Store) -> DataFrame:
    """Build probes from each prefix element's anchor set to the other blocks with that element.

    The anchor is the set in which the element appears earliest relative to the set's size.
    """
    reach_ratio = F.col("reach") / F.col("n_shingles")
    anchor = F.struct(
        reach_ratio.alias("typical"), "set_id", "block", "n_shingles", "reach"
    )
    block_bounds = store(
        _aggregate_block_bounds(
            _explode_prefixes(members, percent), F.max(anchor).alias("anchor")
        )
    )
    anchors = block_bounds.groupBy("element").agg(F.max("anchor").alias("anchor"))
    anchors = anchors.select("element", "anchor.*")
    return store(
        _prune_probes(
            salted_join(block_bounds.drop("anchor"), anchors, "element", "host")
        )
    )


def _build_remaining_probes(
    members: DataFrame, percent: int, store: Store
) -> DataFrame:
    """Build the cross-block probes needed to find every edge between sets of different nodes.

    For each prefix element, the sets of its most frequent node are skipped. The remaining sets probe
    every block in which a different node has that element.
    """
    prefixes = _explode_prefixes(members, percent)
    node_counts = prefixes.groupBy("element", "node").count().groupBy("element")
    node_counts = node_counts.agg(
        F.max(F.struct("count", "node")).alias("top"), F.count("*").alias("n_nodes")
    )
    shared_elements = node_counts.filter("n_nodes > 1").select(
        "element", F.col("top.node").alias("commonest")
    )
    prefixes = store(salted_join(prefixes, shared_elements, "element", "set_id"))
    block_bounds = _aggregate_block_bounds(
        prefixes, F.min("node").alias("min_node"), F.max("node").alias("max_node")
    )
    candidates = salted_join(
        prefixes.filter("node != commonest"), block_bounds, "element", "set_id"
    )
    return _prune_probes(candidates.filter("node != min_node OR node != max_node"))


def _relabel_nodes(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each `node` with the root of its connected component."""
    with_roots = salted_join(df, components, "node", "set_id", "left")
    return with_roots.withColumn("node", F.coalesce("root", "node")).drop("root")


def _find_spanning_edges(
    members: DataFrame, visits: DataFrame, percent: int
) -> DataFrame:
    return _search(members, visits, percent, _find_forest_edges, ["a", "b"])


EdgeFinder = Callable[[SetTrie, np.ndarray, WeightedSets, np.ndarray], np.ndarray]


def _search(
    members: DataFrame,
    visits: DataFrame,
    percent: int,
    report: EdgeFinder,
    columns: list[str],
) -> DataFrame:
    """Build a trie for each probed block and stream the probes in `visits` through it.

    To mitigate skew, a hot block is replicated into lanes that each handle a share of its probes.
    """
    shuffle_cols = [
        F.xxhash64("block", "lane").alias("block"),
        "node",
        "n_shingles",
        "elements",
    ]
    lane_counts = visits.groupBy("block").agg(
        F.ceil(F.count("*") / LANE_VISITORS).alias("lanes")
    )
    lane_id = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    build_side = (
        members.join(lane_counts, "block")
        .withColumn("lane", lane_id)
        .select(*shuffle_cols)
    )
    salted_probes = salted_join(visits, lane_counts, "block", "set_id")
    salted_probes = salted_probes.withColumn(
        "lane", F.pmod(F.xxhash64("set_id", "block"), "lanes")
    )
    probe_side = salted_join(
        salted_probes, members.drop("block"), "set_id", "block"
    ).select(*shuffle_cols)
    combined = build_side.selectExpr("*", "false AS visits").union(
        probe_side.selectExpr("*", "true")
    )
    combined = combined.repartition("block").sortWithinPartitions("block", "visits")
    schema = ", ".join(f"`{name}` bigint" for name in columns)
    return map_batches(
        combined, partial(_search_blocks, percent, report, columns), schema
    )


def _search_blocks(
    percent: int,
    report: EdgeFinder,
    columns: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_buffer, n_buffered = [], 0
    for (_, is_probe), block_batches in groupby(
        _split_batches_by_block(batches), _get_block_and_role
    ):
        if not is_probe:
            build_batch = pa.concat_batches(list(block_batches))
            trie = SetTrie(_sets_from_arrow(build_batch), percent)
            nodes = build_batch["node"].to_numpy()
            continue
        for probe_batch in block_batches:
            edge_buffer.append(
                report(
                    trie,
                    nodes,
                    _sets_from_arrow(probe_batch),
                    probe_batch["node"].to_numpy(),
                )
            )
            n_buffered += 1 + edge_buffer[-1].shape[1]
            if n_buffered >= LINKS_PER_BATCH:
                yield pa.record_batch(list(np.hstack(edge_buffer)), names=columns)
                edge_buffer, n_buffered = [], 0
    if edge_buffer:
        yield pa.record_batch(list(np.hstack(edge_buffer)), names=columns)


def _split_batches_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each contains only build rows or only probe rows of one block."""
    for batch in batches:
        blocks = batch["block"].to_numpy()
        is_probe = batch["visits"].to_numpy(zero_copy_only=False)
        starts = np.union1d(find_run_starts(blocks), find_run_starts(is_probe))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def _get_block_and_role(part: pa.RecordBatch) -> tuple[int, bool]:
    return part["block"][0].as_py(), part["visits"][0].as_py()


def _sets_from_arrow(batch: pa.RecordBatch) -> WeightedSets:
    elements = batch["elements"]
    frequencies, ids, weights, _ = (
        field.to_numpy() for field in elements.flatten().flatten()
    )
    bounds = offsets(elements.value_lengths().to_numpy())
    return WeightedSets(
        batch["n_shingles"].to_numpy(), bounds, frequencies, ids, weights
    )


def _find_forest_edges(
    trie: SetTrie, hosts: np.ndarray, probes: WeightedSets, visitors: np.ndarray
) -> np.ndarray:
    """Return a spanning forest of the matches, with at most one node-to-root edge per node."""
    nodes, node_indices = np.unique(np.append(visitors, hosts), return_inverse=True)
    roots = nodes.copy()
    for build_idx, probe_idx, _ in trie.search(probes):
        matched_roots = roots[
            node_indices[np.append(probe_idx, len(visitors) + build_idx)]
        ]
        if (matched_roots != matched_roots[0]).any():
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
    return np.stack([nodes, roots])[:, nodes != roots]


def _find_pair_edges(
    trie: SetTrie, hosts: np.ndarray, probes: WeightedSets, visitors: np.ndarray
) -> np.ndarray:
    """Return the lower node, higher node, intersection size and union size of every match."""
    pairs = [np.empty((4, 0), np.int64)]
    for build_idx, probe_idx, overlaps in trie.search(probes):
        endpoints = np.sort(
            np.broadcast_arrays(hosts[build_idx], visitors[probe_idx]), axis=0
        )
        unions = trie.sizes[build_idx] + probes.sizes[probe_idx] - overlaps
        pairs.append(np.vstack([endpoints, overlaps, unions]))
    return np.hstack(pairs)
