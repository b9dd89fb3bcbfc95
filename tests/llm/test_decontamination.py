"""Tests for benchmark decontamination against brute-force n-gram matching. All items and texts are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import xxhash64

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_benchmark_hits,
    make_near_duplicate,
    generate_text,
    true_runs,
)
from tests.support import get_executed_plan, to_sorted_tuples
from tonnewise.llm import decontamination
from tonnewise.llm.decontamination import drop_contaminated, remove_benchmark_spans

BENCHMARK_SCHEMA = "item_id bigint, text string"


def make_contaminated_corpus() -> tuple[list, list]:
    rng = random.Random(6)
    passages = [
        generate_text(rng, num_words) for num_words in (3, 9, 10, 11, 40, 40, 25)
    ]
    items = [
        *zip((9, 10, 100, -1, 2, 2, None), passages),
        (11, passages[4]),
        (11, passages[4]),
    ]
    items += [
        (20, None),
        (21, " ?! "),
        (22, "ärger"),
        (23, "la " * 12),
        (24, "Two_words"),
    ]
    texts = [
        f"{generate_text(rng, 20)} {make_near_duplicate(rng, rng.choice(passages), rng.randrange(2))}"
        for _ in range(60)
    ]
    texts += [
        f"{rng.choice(passages)}{rng.choice(passages)} {generate_text(rng, 5)}"
        for _ in range(20)
    ]
    texts += [
        passages[4].upper(),
        passages[4].title().replace(" ", " -- "),
        passages[2].rpartition(" ")[0],
    ]
    return [
        *texts,
        *EDGE_CASE_TEXTS,
        f"{generate_text(rng, 30_000)} {passages[5]} {generate_text(rng, 30_000)}",
    ], items


def assert_matches_brute_force(result_df, texts, items, window_size):
    rows = sorted(result_df.collect(), key=lambda row: row.document.doc_id)
    assert len(rows) == len(texts) and sum(row.n_hit > 0 for row in rows) > 30
    for row, text, (mask, item_ids) in zip(
        rows, texts, find_benchmark_hits(texts, items, window_size)
    ):
        assert (row.n_words, row.n_hit, row.items, row.spans) == (
            len(mask),
            sum(mask),
            item_ids,
            true_runs(mask),
        )
        word_offsets = [
            word.span()
            for word in re.finditer(r"[0-9A-Za-z\x80-\U0010FFFF]+", text or "")
        ]
        for start, end in reversed(true_runs(mask)):
            text = text[: word_offsets[start][0]] + text[word_offsets[end - 1][1] :]
        assert row.text == text


@pytest.mark.parametrize(
    ("width", "broadcast_bytes"), [(10, 1 << 20), (4, 8000)], ids=["whole", "in parts"]
)
def test_hits_and_removed_spans_match_brute_force(
    documents, frame, width, broadcast_bytes
):
    texts, items = make_contaminated_corpus()
    result_df = remove_benchmark_spans(
        documents(texts), frame(BENCHMARK_SCHEMA, items), width, broadcast_bytes
    )
    assert_matches_brute_force(result_df, texts, items, width)


def test_hash_collisions_cause_no_false_positives(documents, frame, monkeypatch):
    monkeypatch.setattr(
        decontamination, "window_hash", lambda words: xxhash64(*words) % 20
    )
    texts, items = make_contaminated_corpus()
    assert_matches_brute_force(
        remove_benchmark_spans(documents(texts[:-1]), frame(BENCHMARK_SCHEMA, items)),
        texts[:-1],
        items,
        10,
    )


def test_duplicate_rows_and_null_ids_are_processed_independently(documents, frame):
    rows = [
        (1, "So, WHAT is two plus two? Four."),
        (1, "Clean."),
        (None, "what is two plus two"),
        (None, None),
    ] * 2
    docs = documents(rows)
    benchmark_df = frame(BENCHMARK_SCHEMA, [(7, "What is two plus two?")])
    cleaned_df = remove_benchmark_spans(docs, benchmark_df).select(
        "document.doc_id", "text", "items"
    )
    expected = [
        (1, "So, ? Four.", ["7"]),
        (1, "Clean.", []),
        (None, "", ["7"]),
        (None, None, []),
    ]
    assert to_sorted_tuples(cleaned_df) == to_sorted_tuples(expected * 2)
    assert drop_contaminated(docs, benchmark_df).columns == docs.columns
    for threshold, expected_rows in [(0, rows[1::2]), (0.8, rows[1::2] + rows[::4])]:
        assert to_sorted_tuples(
            drop_contaminated(docs, benchmark_df, max_hit_share=threshold).select(
                "doc_id", "text"
            )
        ) == to_sorted_tuples(expected_rows)


def test_handles_empty_inputs(documents, frame):
    assert (
        remove_benchmark_spans(
            documents([]), frame(BENCHMARK_SCHEMA, [(1, "one")])
        ).collect()
        == []
    )
    unchanged_df = remove_benchmark_spans(
        documents(["one"]), frame(BENCHMARK_SCHEMA, [])
    ).drop("document")
    assert to_sorted_tuples(unchanged_df) == [(1, [], 0, [], "one")]


def test_plan_has_no_python_udfs_and_shuffles_only_hits(documents, frame, monkeypatch):
    plans = []
    checkpoint = decontamination.checkpointed
    monkeypatch.setattr(
        decontamination,
        "checkpointed",
        lambda df: plans.append(get_executed_plan(df)) or checkpoint(df),
    )
    plans.append(
        get_executed_plan(
            remove_benchmark_spans(
                checkpoint(documents(["one"])), frame(BENCHMARK_SCHEMA, [(1, "one")])
            )
        )
    )
    assert not re.search("Python|Arrow|Pandas|NestedLoop", "".join(plans))
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1, 1, 0]
    assert "BroadcastHashJoin" in plans[1].partition("Exchange hashpartitioning")[2]
