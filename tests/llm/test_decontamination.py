"""Compare benchmark decontamination with a dynamic-programming edit distance reference."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    get_query_plan,
    generate_text,
    table,
    add_conflicting_columns,
    words,
)
from tillcast.llm.decontamination import decontaminate, find_leaks
from tillcast.llm.piece_index import find_closest_match
from tillcast.llm.tables import exclude_documents

BENCHMARK_SCHEMA = "item_id bigint, text string"

# Synthetic benchmark question.
QUESTION = "Which river runs through the old town of Übersee in spring?"


def closest_match_reference(pattern: list, text: list) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90), st.lists(st.integers(-1, 3))
)
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert find_closest_match(pattern, text) == closest_match_reference(pattern, text)


def test_finds_all_items_within_max_edit_distance(spark):
    rng = random.Random(5)
    small_vocab = words(rng, 4)
    items = [words(rng, n) for n in (2, 3, 4, 5, 8, 13, 21, 70)]
    items += [rng.choices(small_vocab, k=n) for n in (6, 9, 12)]
    texts = [rng.choices(small_vocab, k=rng.randint(0, 30)) for _ in range(40)]
    for item in items * 12:
        leak = apply_random_edits(rng, item, rng.randint(0, len(item) // 2))
        texts.append(
            words(rng, rng.randint(0, 3)) + leak + words(rng, rng.randint(0, 3))
        )
    expected = {
        (doc_id, item_id): distance
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := closest_match_reference(item, text)[0]) <= len(item) // 4
    }

    docs = documents(spark, list(map(" ".join, texts)))
    benchmark = table(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    for sizes in ((400, 2), (400, 16), (1 << 20, 16)):
        leaks = find_leaks(docs, benchmark, 25, None, *sizes).collect()
        actual = sorted(((row.doc_id, row.item_id), row.distance) for row in leaks)
        assert actual == sorted(expected.items())
    for row in leaks:
        matched_words = " ".join(texts[row.doc_id])[row.start : row.end].split()
        assert (
            closest_match_reference(items[row.item_id], matched_words)[0]
            == row.distance
        )


def test_matching_ignores_case_and_punctuation_in_long_text(spark):
    reformatted = "WHICH river—runs\nthrough “the” old town, of ÜBERSEE (in spring"
    text = f"é😀 {generate_text(random.Random(6), 20_000)} {reformatted}). {QUESTION}"
    halves = [QUESTION[:30], QUESTION[30:]]
    docs = documents(spark, [text, *halves, *EDGE_CASE_TEXTS])
    leaks = find_leaks(docs, table(spark, BENCHMARK_SCHEMA, [(7, QUESTION)]))
    [leak] = leaks.collect()
    assert (leak.doc_id, leak.item_id, leak.distance) == (0, 7, 0)
    assert text[leak.start : leak.end] == reformatted
    assert "Exchange" not in get_query_plan(leaks)


def test_multi_block_benchmark_scans_documents_once(spark, tmp_path):
    items = [generate_text(random.Random(n), 2) for n in range(12)]
    documents(spark, items).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    leaks = find_leaks(
        docs, table(spark, BENCHMARK_SCHEMA, enumerate(items)), block_bytes=300
    )
    assert (
        get_query_plan(leaks).count("Scan")
        == get_query_plan(leaks).count("ArrowEvalPython")
        == 1
    )
    assert sorted(tuple(row)[:2] for row in leaks.collect()) == [
        (n, n) for n in range(12)
    ]


def test_finds_short_items_and_scripts_without_spaces(spark):
    # Synthetic questions about a river, in Chinese, Japanese and Thai.
    chinese = "春天哪条河流经𠮷野的老城区？"
    japanese = "春にはどの川が流れますか"
    thai = "แม่น้ำสายใดไหลผ่าน"
    items = ["Übersee", "name that river", chinese, japanese, thai, "?!"]
    texts = [
        "Name that river in ÜBERSEE",
        "name this river, or Überseen?!",
        f"第3题abc{chinese}请回答",
        "请问" + chinese.replace("哪条", "哪一条").replace("老", "旧"),
        f"問題{japanese}答え",
        f"คำถาม{thai}เมือง",
        "春天的河流很美，老城区也很美",
    ]
    leaks = find_leaks(
        documents(spark, texts), table(spark, BENCHMARK_SCHEMA, enumerate(items))
    ).collect()
    assert sorted(
        (r.doc_id, r.distance, texts[r.doc_id][r.start : r.end]) for r in leaks
    ) == [
        (0, 0, "Name that river"),
        (0, 0, "ÜBERSEE"),
        (2, 0, chinese[:-1]),
        (3, 2, texts[3][2:-1]),
        (4, 0, japanese),
        (5, 0, thai),
    ]


def test_passage_matching_finds_sufficiently_long_fragments(spark):
    rng = random.Random(19)
    item = words(rng, 41)
    fragments = [
        item[start : start + length] for length in (12, 11) for start in range(30)
    ]
    docs = documents(
        spark, [" ".join(["x"] * 5 + part + ["y"] * 5) for part in [item, *fragments]]
    )
    benchmark = table(spark, BENCHMARK_SCHEMA, [(7, " ".join(item))])
    leaks = find_leaks(docs, benchmark, passage_words=16).select(
        "doc_id", "n_words", "distance"
    )
    assert sorted(map(tuple, leaks.collect())) == [
        (0, 41, 0),
        *[(n, 16, 4) for n in range(1, 31)],
    ]
    assert find_leaks(docs, benchmark).count() == 1


def test_handles_nulls_duplicates_column_conflicts_and_empty_input(spark):
    items = [(1, QUESTION)] * 2 + [
        (None, QUESTION),
        (2, None),
        (3, ""),
        (4, "the new town"),
    ]
    benchmark = add_conflicting_columns(table(spark, BENCHMARK_SCHEMA, items), "doc_id")
    texts = [QUESTION, QUESTION, QUESTION, "clean", None]
    ids = [1, 1, None, None, 2]
    docs = add_conflicting_columns(documents(spark, texts, ids), "item_id distance")

    leaks = find_leaks(docs, benchmark).groupBy("doc_id", "item_id").count().collect()
    assert set(map(tuple, leaks)) == {
        (1, 1, 2),
        (1, None, 2),
        (None, 1, 1),
        (None, None, 1),
    }
    clean_rows = decontaminate(docs, benchmark).collect()
    assert set(map(tuple, clean_rows)) == {
        (None, "clean", "mine", "mine"),
        (2, None, "mine", "mine"),
    }
    assert decontaminate(docs, table(spark, BENCHMARK_SCHEMA, [])).count() == 5
    assert decontaminate(documents(spark, []), benchmark).collect() == []


def test_broadcasts_excluded_ids_only_within_threshold(spark):
    docs = documents(spark, ["a", "b", "c"])
    for threshold, join_strategy in ((2, "BroadcastHashJoin"), (1, "SortMergeJoin")):
        filtered_df = exclude_documents(
            docs, docs.filter("doc_id > 0"), max_broadcast=threshold
        )
        assert join_strategy in get_query_plan(filtered_df) and [
            row.text for row in filtered_df.collect()
        ] == ["a"]
