"""Tests for benchmark decontamination, checked against a brute-force sliding-window reference."""

import random
import re

import pytest

from duebook.llm.decontamination import (
    build_benchmark_windows,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import by_id, prose, table, with_clashing_columns

ITEMS_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def reference_contamination(text, items, window_size):
    word_matches = list(re.finditer(WORD_PATTERN, text.encode().lower().decode()))
    doc_words = [match[0] for match in word_matches]
    hits = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = re.findall(WORD_PATTERN, item_text.encode().lower().decode())
        size = min(window_size, len(item_words))
        windows = [
            item_words[i : i + size]
            for i in range(len(item_words) - size + 1)
            if item_words
        ]
        for i in (
            i for i in range(len(doc_words)) if doc_words[i : i + size] in windows
        ):
            hits.update(range(i, i + size))
            item_ids.add(str(item_id))
    runs = zip(
        sorted(i for i in hits if i - 1 not in hits),
        sorted(i + 1 for i in hits if i + 1 not in hits),
    )
    spans = [
        (word_matches[start].start(), word_matches[end - 1].end(), start, end)
        for start, end in runs
    ]
    return len(doc_words), len(hits), sorted(item_ids), bool(hits), spans


@pytest.mark.parametrize("max_pattern_bytes", [10**6, 250])
def test_matches_reference_with_one_or_multiple_automata(spark, max_pattern_bytes):
    rng = random.Random(6)

    def random_text(count):
        words = rng.choices(["a", "A", "ab", "É", "é", "7", "😀\xa0"], k=count)
        delimited_words = (word + rng.choice([" ", ", ", "_", "\n@"]) for word in words)
        return rng.choice(["", "¿ ", "("]) + "".join(delimited_words)

    items = [(count - 1, random_text(count)) for count in range(2, 13)]
    items += [(20, "?!"), (21, items[3][1]), items[4]]
    texts = [random_text(doc_id % 40) for doc_id in range(200)]
    windows = build_benchmark_windows(table(spark, items, ITEMS_SCHEMA), window_words=4)
    result = find_contamination(
        table(spark, enumerate(texts)), windows, max_pattern_bytes
    )
    assert sorted(result.columns) == [
        "contaminated",
        "doc_id",
        "item_ids",
        "n_hit",
        "n_words",
        "spans",
        "text",
    ]
    actual = by_id(
        result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated", "spans")
    )
    assert [actual[doc_id][1:] for doc_id in range(200)] == [
        reference_contamination(text, items, 4) for text in texts
    ]


def test_matches_questions_and_answers_separately_with_original_offsets(spark):
    benchmark = table(
        spark,
        [(1, "What is red?", "A ripe tomato")],
        "item_id int, question string, answer string",
    )
    text = "Él asked: WHAT,  is\nred... so redder: a ripe-tomato! What is reddish?"
    row = find_contamination(
        table(spark, [(1, text)]),
        build_benchmark_windows(benchmark, ["question", "answer"]),
    ).first()
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHAT,  is\nred",
        "a ripe-tomato",
    ]


def test_handles_edge_case_rows(spark):
    item_text = prose(12, "item", "bb")
    long_text = prose(100_000, "long")
    windows = build_benchmark_windows(
        with_clashing_columns(
            table(spark, [(None, item_text), (1, None), (2, "")], ITEMS_SCHEMA)
        )
    )
    item_prefix = " ".join(item_text.split()[:9])
    rows = [
        (1, None),
        (2, ""),
        (3, item_prefix),
        (3, item_prefix),
        (None, item_text),
        (4, f"{long_text} {item_text}"),
    ]
    documents = with_clashing_columns(table(spark, rows))
    actual = (
        find_contamination(documents, windows)
        .select("n_words", "n_hit", "item_ids")
        .collect()
    )
    assert actual == [
        (0, 0, []),
        (0, 0, []),
        (9, 0, []),
        (9, 0, []),
        (12, 12, [""]),
        (100_012, 12, [""]),
    ]
    assert drop_contaminated(documents, windows).collect() == documents.collect()[:4]
    assert find_contamination(table(spark, []), windows).count() == 0
    assert (
        drop_contaminated(
            documents, build_benchmark_windows(table(spark, [], ITEMS_SCHEMA))
        ).count()
        == 6
    )
