import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, expr, size

from lakescout.llm import passage_index, queries
from lakescout.llm.cgk import infix_distances
from lakescout.llm.decontamination import drop_contaminated, find_leaks
from lakescout.llm.excerpts import ExcerptRouter
from lakescout.llm.passage_index import PassageIndex
from lakescout.llm.passages import LeakRules, Passages, NgramPrefilter
from tests.building import table
from tests.comparison import assert_same_rows, get_query_plan, read_table_rows
from tests.llm.corpus import (
    BENCHMARK,
    add_conflicting_keys,
    documents,
    numbered,
    edge_case_documents,
    generate_text,
)


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.casefold())


def reference_edit_distance(pattern: list, text: list) -> int:
    costs = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, start=1):
        prev_costs, costs = costs, [i]
        for j, word in enumerate(text):
            substitution_cost = prev_costs[j] + (word != pattern_word)
            costs.append(min(substitution_cost, prev_costs[j + 1] + 1, costs[-1] + 1))
    return min(costs)


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    words = list(words)
    for i in range(num_edits):
        position, (removed, added) = rng.randrange(len(words)), rng.choice(
            [(1, 0), (1, 1), (0, 1)]
        )
        words[position : position + removed] = [f"edit{i}"] * added
    return words


def make_benchmark_df(spark, texts):
    return table(
        spark, BENCHMARK, ({"item_id": n, "text": text} for n, text in enumerate(texts))
    )


def test_infix_distances_match_reference_edit_distance():
    rng = np.random.default_rng(1)
    patterns = rng.integers(3, size=(200, 9))
    regions = rng.integers(3, size=(200, 14))
    lengths = rng.integers(1, 10, size=200)
    expected = [
        reference_edit_distance(p[:n], r) for p, n, r in zip(patterns, lengths, regions)
    ]
    assert infix_distances(patterns, lengths, regions).tolist() == expected


@pytest.mark.parametrize("context_words", [0, 30])
def test_recall_meets_target_at_max_edit_distance(large_tables, context_words):
    items = [
        words_of(row["text"])[:64] for row in read_table_rows(large_tables, "benchmark")
    ]
    rng = random.Random(context_words)
    injected = list(enumerate(items)) * 4
    passages = (
        (n, " ".join(apply_random_edits(words, len(words) // 5, rng)))
        for n, words in injected
    )
    texts = [
        f"{generate_text(n, context_words)} {text} {generate_text(n, context_words)}"
        for n, text in passages
    ]
    matches = (
        PassageIndex(list(map(" ".join, items)), LeakRules()).search(texts).T.tolist()
    )
    assert sum(
        injected[text_idx][0] == item_idx for text_idx, item_idx, _, _ in matches
    ) >= 0.99 * len(texts)
    for text_idx, item_idx, edits, length in matches:
        assert (
            reference_edit_distance(items[item_idx], words_of(texts[text_idx]))
            <= edits
            <= length // 5
        )


def test_matches_single_lines_long_items_and_unspaced_scripts():
    question = generate_text(1, 14)
    answer = generate_text(2, 30)
    long_item = generate_text(3, 1000)
    items = [
        f"{question}\n{answer}",
        long_item,
        "太陽系で最も大きい惑星はどれですか",
        "yes or no",
    ]
    index = PassageIndex(items, LeakRules())
    halves = answer.split()[:15], answer.split()[15:]
    texts = [
        f"{generate_text(4)} {question.upper().replace(' ', ' ,\n')} {generate_text(5)}",
        " ".join(apply_random_edits(long_item.split(), 180, random.Random(1))),
        "問題:太陽系で最も大きな惑星はどれですか。答え",
        *map(" ".join, halves),
        " ".join(reversed(answer.split())),
        "say yes or no",
    ]
    assert index.search(texts)[:2].T.tolist() == [[0, 0], [1, 1], [2, 2], [6, 3]]


def test_short_items_require_verbatim_match():
    items = [
        "Who wrote Hamlet, exactly?",
        "ดาวเคราะห์ดวงใดใหญ่ที่สุด",
        "Serendipity",
        "two words",
    ]
    texts = [f"{generate_text(1)} {item.upper()} {generate_text(2)}" for item in items]
    texts += [f"คำถาม{items[1]}ในระบบสุริยะ", "serendipity"]
    texts += ["Who wrote Macbeth, exactly? Two", "words"]
    matches = PassageIndex(items, LeakRules()).search(texts)[:2].T.tolist()
    assert matches == [[0, 0], [1, 1], [2, 2], [3, 3], [4, 1], [5, 2]]


INSTRUCTION = generate_text(5, 48)


@pytest.mark.parametrize("between", ["\n", " "])
def test_ignores_shared_instruction_but_matches_item_specific_text(between):
    questions = [*(generate_text(100 + i, 12) for i in range(499)), "Peru?"]
    index = PassageIndex(
        [INSTRUCTION + between + question for question in questions], LeakRules()
    )
    texts = [
        INSTRUCTION,
        f"{INSTRUCTION} {generate_text(7)}",
        "Peru",
        questions[3],
        f"{INSTRUCTION} Peru",
    ]
    assert index.search(texts)[:2].T.tolist() == [[3, 3], [4, 499]]


def test_splits_oversized_buckets_without_missing_leaks(monkeypatch):
    # The items differ only at the start and end, so prefix/suffix trimming cannot remove the shared text.
    items = [
        f"{generate_text(2 * n, 10)} {generate_text(9, 24)} {generate_text(2 * n + 1, 10)}"
        for n in range(5, 4005)
    ]
    index = PassageIndex(items, LeakRules())
    candidate_counts = []
    rng = random.Random(1)

    def count_and_verify(patterns, lengths, regions):
        candidate_counts.append(len(patterns))
        return infix_distances(patterns, lengths, regions)

    monkeypatch.setattr(passage_index, "infix_distances", count_and_verify)
    assert index.search(items[:100])[:2].T.tolist() == [[n, n] for n in range(100)]
    assert sum(candidate_counts) < 100 * 100
    texts = [" ".join(apply_random_edits(item.split(), 3, rng)) for item in items[:100]]
    assert index.search(texts).shape[1] >= 90


def test_oversized_bucket_returns_all_matches_of_exhaustive_bucket_scan(monkeypatch):
    items = [
        f"{generate_text(2 * n, 5)} {generate_text(9, 30)} {generate_text(2 * n + 1, 5)}"
        for n in range(5, 35)
    ]
    rng = random.Random(1)
    injected = list(enumerate(items)) * 20
    texts = [" ".join(apply_random_edits(item.split(), 2, rng)) for _, item in injected]
    matches = PassageIndex(items, LeakRules()).search(texts)[:2].T.tolist()
    monkeypatch.setattr(passage_index, "_CROWD", len(items))
    exhaustive_matches = PassageIndex(items, LeakRules()).search(texts)[:2].T.tolist()
    assert [pair for pair in exhaustive_matches if pair not in matches] == []
    assert all(injected[text_idx][0] == item_idx for text_idx, item_idx in matches)
    assert len(matches) >= 0.99 * len(texts)


@pytest.mark.parametrize("variants", [1, 8])
def test_duplicate_items_do_not_reduce_recall(monkeypatch, variants):
    monkeypatch.setattr(passage_index, "_ENTRIES_AT_ONCE", 5000)
    distinct_items = [f"{generate_text(1, 29)} end{n}" for n in range(variants)]
    rng = random.Random(1)
    texts = [
        " ".join(apply_random_edits(words_of(distinct_items[0]), 6, rng))
        for _ in range(60)
    ]
    baseline_matches = (
        PassageIndex(distinct_items, LeakRules()).search(texts)[:2].T.tolist()
    )
    matches = (
        PassageIndex(distinct_items * 20, LeakRules()).search(texts)[:2].T.tolist()
    )
    true_matches = [
        (text_idx, item_idx)
        for text_idx, item_idx in np.ndindex(len(texts), variants)
        if reference_edit_distance(
            words_of(distinct_items[item_idx]), words_of(texts[text_idx])
        )
        <= 6
    ]

    def expand_duplicates(pairs):
        return {
            (text_idx, item_idx + variants * copy)
            for text_idx, item_idx in pairs
            for copy in range(20)
        }

    assert (
        expand_duplicates(baseline_matches)
        <= set(map(tuple, matches))
        <= expand_duplicates(true_matches)
    )
    assert len(matches) >= 0.99 * 20 * len(true_matches) > 0


def test_fuzzy_leaks_match_brute_force_in_single_corpus_scan(spark):
    rng = random.Random(1)
    questions = [words_of(generate_text(200 + n, 24)) for n in range(60)]
    injected = (apply_random_edits(questions[n % 60], n % 8, rng) for n in range(80))
    texts = [
        *(
            f"{generate_text(n, 6)} {' '.join(words)}"
            for n, words in enumerate(injected)
        ),
        INSTRUCTION,
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, words in enumerate(map(words_of, texts))
        for item_id, question in enumerate(questions)
        if set(question) & set(words) and reference_edit_distance(question, words) <= 4
    }
    items = [f"{INSTRUCTION}\n{' '.join(question)}" for question in questions]
    rows_read = spark.sparkContext.accumulator(0)
    docs_df = documents(spark, numbered(texts))
    instrumented_df = docs_df.mapInArrow(
        lambda batches: (rows_read.add(len(b)) or b for b in batches), docs_df.schema
    )
    block_bytes = sum(map(len, items)) // 10
    leaks_df = find_leaks(
        instrumented_df, make_benchmark_df(spark, items), block_bytes=block_bytes
    )
    assert rows_read.value == len(texts)
    matches = set(leaks_df.select("doc_id", explode("leaks.item_id")).collect())
    assert matches <= expected and len(matches) >= 0.95 * len(expected) > 40


def test_router_sends_only_excerpts_to_candidate_blocks():
    rules = LeakRules()
    items = [generate_text(i, 30) for i in range(4)]
    global_filter = NgramPrefilter(16)
    block_filters = {block: NgramPrefilter(14) for block in range(4)}
    for block, item in enumerate(items):
        for prefilter in (global_filter, block_filters[block]):
            prefilter.add(Passages([item], rules))
    texts = [
        generate_text(9),
        f"{generate_text(10, 5000)} {items[2]} {generate_text(11, 5000)} {items[0]}",
        "",
        items[2],
    ]
    excerpts_by_block = dict(
        ExcerptRouter(rules, global_filter, block_filters).route(texts)
    )
    assert {
        block: excerpts.texts.tolist() for block, excerpts in excerpts_by_block.items()
    } == {0: [1], 2: [1, 3]}
    for block, excerpts in excerpts_by_block.items():
        assert len(excerpts.words) < 200
        matches = PassageIndex([items[block]], rules).search_words(
            excerpts.words, excerpts.bounds
        )
        assert matches.T.tolist() == [[i, 0, 0, 30] for i in range(len(excerpts.texts))]


def test_multi_block_search_matches_single_index_on_skewed_leaks(spark, small_limits):
    items = [
        *(generate_text(500 + n, 3 + 7 * n) for n in range(24)),
        "Serendipity",
        "two words",
    ]
    leaked_items = (
        items[5 if n % 3 == 0 else n % 26] * (n % 4 > 0) for n in range(300)
    )
    texts = [
        f"{item} {generate_text(n, 200)} {item}" for n, item in enumerate(leaked_items)
    ]
    docs_df = documents(spark, numbered(texts)).withColumn(
        "doc_id", col("doc_id").cast("int")
    )
    single_index_df = find_leaks(docs_df, make_benchmark_df(spark, items))
    multi_block_df = find_leaks(
        docs_df, make_benchmark_df(spark, items), block_bytes=6000
    )
    assert sorted(multi_block_df.collect()) == sorted(single_index_df.collect())
    assert multi_block_df.filter(size("leaks") == 1).count() == 225


def test_finds_all_verbatim_leaks_in_sample_tables(spark, medium_tables):
    items = {
        row["item_id"]: row["text"]
        for row in read_table_rows(medium_tables, "benchmark")
    }
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(medium_tables, "documents")
    }
    results = queries.benchmark_leaks(spark, medium_tables).collect()
    assert sorted(row.doc_id for row in results) == sorted(texts)
    for row in results:
        reported_ids = set(map(int, filter(None, row["items"].split(","))))
        assert reported_ids >= {
            item_id for item_id, item in items.items() if item in texts[row.doc_id]
        }
        for item_id in reported_ids:
            passages = map(words_of, [items[item_id], *items[item_id].split("\n")])
            doc_words = words_of(texts[row.doc_id])
            assert any(
                5 * reference_edit_distance(passage, doc_words) <= len(passage) >= 10
                for passage in passages
            )
    assert any(row.contaminated for row in results)


def test_handles_edge_case_rows_with_multi_block_benchmark(spark):
    items = [
        generate_text(1),
        generate_text(199, 600)[-300:],
        None,
        "",
        "?!",
        generate_text(900),
        generate_text(901),
    ]
    benchmark_df = make_benchmark_df(spark, items)
    rows = edge_case_documents()
    docs_df = documents(spark, rows, clashing=True)
    expected_ids = [
        [0] if row["text"] == items[0] else [1] * (row["doc_id"] == 5) for row in rows
    ]
    leaks_df = find_leaks(docs_df, benchmark_df.union(benchmark_df), block_bytes=700)
    expected_rows = [
        {"doc_id": row["doc_id"], "item_id": ids}
        for row, ids in zip(rows, expected_ids)
    ]
    assert_same_rows(leaks_df.select("doc_id", "leaks.item_id"), expected_rows)
    clean_rows = [row for row, leaks in zip(rows, expected_ids) if not leaks]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert_same_rows(clean_df, add_conflicting_keys(clean_rows))
    assert set(re.findall(r"\w+Join", get_query_plan(clean_df))) == {
        "BroadcastHashJoin"
    }


def test_matches_item_with_invalid_utf8(spark):
    # Append a deliberately invalid UTF-8 byte to the item.
    malformed_df = make_benchmark_df(spark, [generate_text(1)]).withColumn(
        "text", expr("text || string(X'FF')")
    )
    docs_df = documents(
        spark, numbered([f"{generate_text(1)} {generate_text(2)}", generate_text(3)])
    )
    assert [
        row.doc_id for row in drop_contaminated(docs_df, malformed_df).collect()
    ] == [1]


def test_handles_empty_inputs(spark):
    rows = edge_case_documents()
    assert_same_rows(
        drop_contaminated(documents(spark, rows), make_benchmark_df(spark, [])), rows
    )
    assert find_leaks(
        documents(spark, []), make_benchmark_df(spark, [generate_text(1)])
    ).isEmpty()
    two_block_df = make_benchmark_df(spark, [generate_text(1), "?!" * 200])
    assert find_leaks(documents(spark, []), two_block_df, block_bytes=500).isEmpty()
