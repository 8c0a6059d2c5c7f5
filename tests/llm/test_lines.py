"""Test fuzzy line deduplication against a brute-force all-pairs reference."""

import random
import re
from functools import cache
from itertools import combinations

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from duebook.llm import lines
from duebook.llm.lines import dedup_lines, is_similar, normalize_line
from duebook.llm.minhash import BANDS, HASHES, SIGNATURE, banded, minhash
from duebook.sources.scratch import stage
from tests.llm.corpus import (
    by_id,
    components,
    prose,
    uses_python_udf,
    table,
    with_clashing_columns,
    words,
)


def levenshtein(left, right):
    right_chars = np.array(list(right))
    offsets = np.arange(len(right) + 1)
    row = offsets
    for char in left:
        row = np.concatenate(
            [[row[0] + 1], np.minimum(row[1:] + 1, row[:-1] + (right_chars != char))]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def reference_is_similar(left, right, percent=80):
    return 100 * levenshtein(left, right) <= (100 - percent) * max(
        len(left), len(right)
    )


def similar_pairs(forms):
    """Return all similar pairs by brute force, using DuckDB's edit distance to stay independent of Spark."""
    query = """
        WITH forms AS (SELECT unnest(?) AS form)
        SELECT a.form, b.form FROM forms a JOIN forms b ON a.form < b.form
        WHERE 5 * levenshtein(a.form, b.form) <= greatest(length(a.form), length(b.form))
    """
    return duckdb.execute(query, [list(forms)]).fetchall()


@cache
def deduplicated_by_hand(*texts):
    def normalize(line):
        return " ".join(re.findall(r"[^\W\d_]+", line.lower()))

    forms = {
        form for text in texts for form in map(normalize, text.split("\n")) if form
    }
    roots = components(forms, similar_pairs(forms))
    seen = set()
    assert 0 < len(set(roots.values())) < len(roots) - 50
    assert any(
        roots[a] != roots[b] and set(a.split()) == set(b.split())
        for a, b in combinations(forms, 2)
    )

    def is_first_occurrence(line):
        root = roots.get(normalize(line))
        return root is None or (root not in seen and not seen.add(root))

    return ["\n".join(filter(is_first_occurrence, text.split("\n"))) for text in texts]


def apply_random_edits(tokens, rng, num_edits):
    edited = list(tokens)
    for _ in range(num_edits):
        index = rng.randrange(len(edited) + 1)
        edited[index : index + rng.randint(0, 1)] = words(
            rng.randint(0, 1), rng.random()
        )
    return " ".join(edited) or "x"


def test_single_word_substitution_is_duplicate_at_any_length(spark, monkeypatch):
    rng, texts = random.Random(1), []
    for seed, size in enumerate([8, 10, 14, 19, 25, 40, 57, 100] * 10):
        tokens = words(size, seed, "bb")
        texts.append(" ".join(tokens))
        tokens[rng.randrange(size)] = prose(1, -seed, "bb")
        texts.append(" ".join(tokens))
    texts.append(" ".join(reversed(texts[0].split())))

    monkeypatch.setattr(lines, "_PASS_ENTRIES", 8_000)
    result = by_id(dedup_lines(table(spark, enumerate(texts))))
    assert [
        result[doc_id].text for doc_id in range(len(texts))
    ] == deduplicated_by_hand(*texts)


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_the_shortcuts_agree_with_the_whole_edit_distance(spark, percent):
    rng = random.Random(percent)
    originals = [
        rng.choices("a b ab ba abab é😀".split(), k=rng.randint(1, 12))
        for _ in range(1_500)
    ]
    pairs = [
        (" ".join(tokens), apply_random_edits(tokens, rng, rng.randint(0, 3)))
        for tokens in originals
    ]
    pairs += [
        (" ".join(left), " ".join(right))
        for left, right in zip(originals, originals[1:])
    ]
    result_df = table(spark, pairs, "a string, b string").select(
        is_similar(F.col("a"), F.col("b"), percent / 100)
    )
    assert [row[0] for row in result_df.collect()] == [
        reference_is_similar(*pair, percent) for pair in pairs
    ]


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_long_text_fast_paths_are_correct_at_any_length(spark, monkeypatch, percent):
    monkeypatch.setattr(lines, "_SHORT_LENGTH", 0)
    test_the_shortcuts_agree_with_the_whole_edit_distance(spark, percent)


def test_short_texts_and_word_substitutions_skip_alignment(spark, monkeypatch):
    tokens = words(200, "long")
    replaced = [
        "other" if index % 20 == 0 else word for index, word in enumerate(tokens)
    ]
    pairs = [
        (prose(6, 1), prose(6, 2)),
        (prose(6, 1), prose(6, 1) + "s"),
        (" ".join(tokens), " ".join(replaced)),
    ]
    monkeypatch.setattr(
        lines, "_aligning_cost", lambda *_: F.raise_error("aligned").cast("int")
    )
    result_df = table(spark, pairs, "a string, b string").select(
        is_similar(F.col("a"), F.col("b"), 0.8)
    )
    assert [row[0] for row in result_df.collect()] == [False, True, True]


def test_unlikely_pairs_skip_alignment(spark, monkeypatch):
    pairs = [
        (prose(90, 1), prose(90, 2)),
        (prose(90, 1), f"opening {prose(90, 1)} closing"),
    ]
    monkeypatch.setattr(
        lines, "_aligning_cost", lambda *_: F.raise_error("aligned").cast("int")
    )
    result_df = table(spark, pairs, "a string, b string").select(
        is_similar(F.col("a"), F.col("b"), 0.8, likely=False)
    )
    assert [row[0] for row in result_df.collect()] == [False, True]


@pytest.mark.parametrize("slice_rows", [8, 2_048])
def test_dedup_matches_brute_force_reference(spark, monkeypatch, slice_rows):
    rng = random.Random(5)
    pool = [
        apply_random_edits(words(70, seed % 3), rng, rng.randint(0, 2))
        for seed in range(240)
    ]
    pool += [" ".join(rng.sample(words(6, "shuffled"), 6)) for _ in range(40)]
    pool += [prose(seed % 20, seed) for seed in range(150)] + [
        "Page 1 of 9",
        "PAGE 22, of 30!",
        "---",
        "1 2",
    ] * 20
    rng.shuffle(pool)
    texts = ["\n".join(pool[start : start + 5]) for start in range(0, len(pool), 5)]

    def stage_without_udf(df):
        assert not uses_python_udf(df)
        return stage(df)

    monkeypatch.setattr(lines, "stage", stage_without_udf)
    result = by_id(
        stage_without_udf(
            dedup_lines(table(spark, enumerate(texts)), slice_rows=slice_rows)
        )
    )
    assert [
        result[doc_id].text for doc_id in range(len(texts))
    ] == deduplicated_by_hand(*texts)


def test_each_distinct_line_is_minhashed_once_and_shuffled_about_once_per_band(
    spark, monkeypatch
):
    variants = [
        f"{prose(60, seed)} {suffix}" for seed in range(20) for suffix in ("one", "two")
    ]
    signature_counts, band_entry_counts = [], []

    def counting_minhash(df, *args):
        signature_counts.append(df.count())
        return minhash(df, *args)

    def counting_banded(df, bands, key_as):
        band_entry_counts.append(df.count() * len(bands))
        return banded(df, bands, key_as)

    monkeypatch.setattr(lines, "minhash", counting_minhash)
    monkeypatch.setattr(lines, "banded", counting_banded)
    result = by_id(dedup_lines(table(spark, enumerate(variants * 3))))
    assert {doc_id: row.text for doc_id, row in result.items() if row.text} == dict(
        list(enumerate(variants))[::2]
    )
    assert signature_counts == [len(variants)]
    assert BANDS * len(variants) <= sum(band_entry_counts) < 1.1 * BANDS * len(variants)


@pytest.mark.parametrize("slice_rows", [32, 2_048])
def test_pairs_components_of_any_size_without_self_pairs(spark, slice_rows):
    roots = [0] * 70 + [70] * 64 + [134] * 63 + [197] * 2 + [199, 200]
    identical_forms = [
        (node, "all have one signature", 22, 3) for node in range(len(roots))
    ]
    forms_df = table(
        spark, identical_forms, "node long, form string, length int, gram int"
    )
    signatures_df = minhash(forms_df, "form", "node", "length")
    components_df = table(
        spark,
        [(node, root) for node, root in enumerate(roots) if node != root],
        "node long, root long",
    )

    def get_forms(nodes_df):
        assert sorted(row.node for row in nodes_df.collect()) == list(range(len(roots)))
        return forms_df.select("node", "form")

    pairs = lines._find_cross_component_pairs(
        signatures_df, components_df, get_forms, 0.8, slice_rows
    ).collect()
    assert sorted(tuple(sorted(pair)) for pair in pairs) == list(
        combinations(sorted(set(roots)), 2)
    )


@pytest.mark.parametrize("slice_rows", [32, 2_048])
def test_finds_single_cross_component_edge_among_all_candidates(spark, slice_rows):
    roots = [0] * 70 + [70] * 64 + [134] * 63 + [197] * 2 + [199, 200]
    duplicate_of = {133: 69, 196: 100, 198: 150, 199: 33}
    texts = [
        (node, prose(8, duplicate_of.get(node, node))) for node in range(len(roots))
    ]
    identical_forms = [
        (node, "all have one signature", 22, 3) for node in range(len(roots))
    ]
    signatures_df = minhash(
        table(spark, identical_forms, "node long, form string, length int, gram int"),
        "form",
        "node",
        "length",
    )
    components_df = table(
        spark,
        [(node, root) for node, root in enumerate(roots) if node != root],
        "node long, root long",
    )
    forms_df = table(spark, texts, "node long, form string")
    pairs = lines._find_cross_component_pairs(
        signatures_df,
        components_df,
        lambda nodes_df: forms_df.join(nodes_df, "node"),
        0.8,
        slice_rows,
    ).collect()
    assert sorted(tuple(sorted(pair)) for pair in pairs) == [
        (0, 70),
        (0, 199),
        (70, 134),
        (134, 197),
    ]


def test_templated_lines_do_not_materialize_all_pairs(spark, monkeypatch):
    texts = [f"{prose(9, 'template')} {prose(4, seed, 'bb')}" for seed in range(500)]
    roots = components(texts, similar_pairs(texts))
    row_counts = []

    def counting_stage(df):
        staged_df = stage(df)
        row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(lines, "stage", counting_stage)
    result = by_id(dedup_lines(table(spark, enumerate(texts))))
    first_text_by_root = {roots[text]: text for text in reversed(texts)}
    assert sorted(row.text for row in result.values() if row.text) == sorted(
        first_text_by_root.values()
    )
    assert max(row_counts) <= BANDS * len(texts)


def test_band_search_reuses_one_shuffle_for_both_sides(spark, monkeypatch):
    identical_forms = [
        (node, node, "all have one signature", 22, 3) for node in range(3)
    ]
    forms_df = table(
        spark,
        identical_forms,
        "node long, rank long, form string, length int, gram int",
    )
    ranked_df = stage(minhash(forms_df, "form", "node", "length", "rank"))
    plans = []

    def capture_plan_and_stage(df):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df)

    monkeypatch.setattr(lines, "stage", capture_plan_and_stage)
    assert [
        len(row.buckets)
        for row in lines._find_candidate_buckets(ranked_df, 1_000, 0.8, 2_048).collect()
    ] == [BANDS] * 3
    assert len(plans) == 1 and "ReusedExchange" in plans[0]


def test_normalize_line_keeps_letter_sequences_regardless_of_separator(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("aaBÉд語𐐀   ,1_\t😀", k=rng.randrange(30)))
        for _ in range(500)
    ]
    texts.append("a " * 100_000)
    result = (
        table(spark, enumerate(texts)).select(normalize_line(F.col("text"))).collect()
    )
    assert [row[0] for row in result] == [
        " ".join(re.findall(r"[^\W\d_]+", text.lower())) for text in texts
    ]


def test_signatures_match_reference_without_overflow_checks(spark):
    def reference_signature(text):
        padded = f"  {text}  "
        shingle_hashes = [
            xxhash.xxh64_intdigest(padded[i : i + 3].encode("utf-16-be"), 42)
            for i in range(len(padded) - 2)
        ]
        factors = random.Random(0).sample(range(2**30 + 1, 2**31, 2), HASHES)
        return bytes(
            min((digest >> 32) * factor % 2**32 for digest in shingle_hashes) >> 8 & 255
            for factor in factors
        )

    texts = [prose(size, size, "cc") for size in (1, 9, 200)]
    signatures_df = minhash(
        table(spark, enumerate(texts)).withColumn("gram", F.lit(3)), "text", "doc_id"
    )
    result = by_id(signatures_df.select("doc_id", *SIGNATURE))
    assert [
        np.array(result[doc_id][1:], "<i8").tobytes() for doc_id in range(3)
    ] == list(map(reference_signature, texts))

    aggregate = signatures_df._jdf.queryExecution().analyzed().child()
    least_expr = (
        aggregate.aggregateExpressions().last().child().aggregateFunction().child()
    )
    assert least_expr.children().head().left().evalMode().toString() == "LEGACY"
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_handles_edge_case_rows(spark):
    long_text = prose(80_000, "long")
    rows = [
        (1, None),
        (2, ""),
        (3, "One.\n\none\r\n\nTwo"),
        (3, "One.\n\none\r\n\nTwo"),
        (3, "Three"),
        (None, "two\nFour\nthree"),
        (4, "TWO 2"),
        (5, f"first {long_text} last"),
        (6, f"opening {long_text} closing\nFive"),
    ]
    result = dedup_lines(with_clashing_columns(table(spark, rows))).select(
        "doc_id", "text", "n_removed", "line"
    )
    result = result.collect()
    assert len(result) == 8 and {row.line for row in result} == {"theirs"}
    assert {row[:3] for row in result} == {
        (1, None, 0),
        (2, "", 0),
        (3, "One.\n\n\nTwo", 1),
        (3, "Three", 0),
        (None, "Four", 2),
        (4, "", 1),
        (5, f"first {long_text} last", 0),
        (6, "Five", 1),
    }


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(table(spark, [])).collect() == []
