"""Finding benchmark questions and answers in a corpus with an Aho-Corasick automaton.

Texts are normalised to their words: A-Z is lower-cased, and ASCII other than letters and digits separates words.
Every window of consecutive words of every item is a pattern of one automaton, which reads each normalised document
once. The words that its matches cover are then mapped back to offsets in the original text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from duebook.llm.batches import apply_text_udf, readable
from duebook.llm.columns import TEXT, temp_column_name, expand_struct
from duebook.operators.columns import union_by_name
from duebook.operators.skew import salted_join
from duebook.sources.scratch import stage

WINDOW_WORDS = 10
# An automaton takes about 45 bytes of memory for each byte of its patterns, in every Python worker.
AUTOMATON_PATTERN_BYTES = 6 * 2**20

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_SPAN = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "first_word": pa.int64(),
        "end_word": pa.int64(),
    }
)
_MATCHES_TYPE = pa.struct(
    {"n_words": pa.int64(), "item_ids": pa.list_(pa.string()), "spans": pa.list_(_SPAN)}
)


def build_benchmark_windows(
    benchmark: DataFrame,
    text_columns: Sequence[str] = (TEXT,),
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Each distinct normalised ``window`` of the benchmark, with the ``item_ids`` that have it, as text.

    Every one of ``text_columns``, such as a question and its answer, gives windows of its own. A text of fewer words
    is one window, and one without words gives none. A null id becomes the empty text.
    """

    def normalise(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_split_words(text) for text in texts.cast(pa.binary()).to_pylist()],
            pa.list_(pa.string()),
        )

    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    texts = benchmark.select(item_id, F.explode(F.array(*text_columns)).alias(TEXT))
    items = texts.select(
        "item_id", apply_text_udf(normalise, "array<string>", TEXT).alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, window_words), " ")
    )
    found = items.select("item_id", F.explode_outer(windows).alias("window")).where(
        F.col("window") != ""
    )
    return found.groupBy("window").agg(F.collect_set("item_id").alias("item_ids"))


def find_contamination(
    documents: DataFrame,
    windows: DataFrame,
    max_pattern_bytes: int = AUTOMATON_PATTERN_BYTES,
) -> DataFrame:
    """Add to each document what it shares with the :func:`benchmark_windows`.

    These are its ``n_words``, the ``n_hit`` of them inside any window, the sorted ``item_ids`` of those windows, and
    ``contaminated``. Its ``spans`` are the runs of hit words, with ``start`` and ``end`` in code points of the
    original text and ``first_word`` and ``end_word`` in words, all from 0 and without their ends.

    A null or empty text has no words. Repeated rows stay. The windows are broadcast only up to about
    ``max_pattern_bytes``; more are dealt to several automata, which read the corpus in turn, with the same result.
    """
    rows, findings = _with_matches(documents, windows, max_pattern_bytes)
    hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end_word"] - span["first_word"],
    )
    annotated = expand_struct(rows, findings).drop(
        *set(rows.columns) - set(documents.columns)
    )
    return annotated.withColumns({"n_hit": hit, "contaminated": F.size("spans") > 0})


def drop_contaminated(
    documents: DataFrame,
    windows: DataFrame,
    max_pattern_bytes: int = AUTOMATON_PATTERN_BYTES,
) -> DataFrame:
    """The documents, unchanged, in which no window occurs. Null and empty texts stay, and so do repeated rows."""
    rows, findings = _with_matches(documents, windows, max_pattern_bytes)
    return rows.where(F.size(findings["spans"]) == 0).drop(
        *set(rows.columns) - set(documents.columns)
    )


def _with_matches(
    documents: DataFrame, windows: DataFrame, max_pattern_bytes: int
) -> tuple[DataFrame, Column]:
    windows = stage(windows)
    size = F.octet_length("window") + F.octet_length(F.array_join("item_ids", ","))
    (pattern_bytes,) = windows.agg(F.zeroifnull(F.sum(size))).first()
    automata = max(1, math.ceil(pattern_bytes / max_pattern_bytes))
    turn = F.pmod(F.xxhash64("window"), F.lit(automata))
    *earlier, last = (
        _scan(windows.where(turn == number)) for number in range(automata)
    )
    if not earlier:
        return documents, last

    # Findings depend on the text alone, so the earlier passes keep theirs under its digest.
    digest = temp_column_name()
    others = temp_column_name()
    own = temp_column_name()
    documents = documents.withColumn(digest, F.sha2(readable(TEXT), 256))
    passes = (
        documents.select(digest, scan.alias(others)).where(
            F.size(f"{others}.spans") > 0
        )
        for scan in earlier
    )
    hits = union_by_name(stage(found.distinct()) for found in passes)
    rows = salted_join(
        documents,
        hits.groupBy(digest).agg(F.collect_list(others).alias(others)),
        [digest],
        "left",
    )
    everything = F.array_append(F.coalesce(others, F.array()), F.col(own))
    return rows.withColumn(own, last), F.struct(
        F.col(own)["n_words"].alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(everything["item_ids"]))).alias(
            "item_ids"
        ),
        _merge_spans(F.flatten(everything["spans"])).alias("spans"),
    )


def _merge_spans(spans: Column) -> Column:
    """Spans in order, with those that overlap or touch made one."""

    def add(merged: Column, span: Column) -> Column:
        last = F.try_element_at(merged, F.lit(-1))
        longer = last.withField("end", span["end"]).withField(
            "end_word", span["end_word"]
        )
        before_last = F.slice(merged, 1, F.size(merged) - 1)
        return (
            F.when(last["end_word"] >= span["end_word"], merged)
            .when(
                last["end_word"] >= span["first_word"],
                F.array_append(before_last, longer),
            )
            .otherwise(F.array_append(merged, span))
        )

    return F.aggregate(
        F.array_sort(spans), F.array().cast(from_arrow_type(pa.list_(_SPAN))), add
    )


def _scan(windows: DataFrame) -> Column:
    """The findings of one automaton. Its patterns are sent, as they are far smaller, and each task builds it."""
    patterns = windows.sparkSession.sparkContext.broadcast(
        [tuple(row) for row in windows.collect()]
    )

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for window, item_ids in patterns.value:
            automaton.add_word(f" {window} ", (window.count(" ") + 1, item_ids))
        automaton.make_automaton()
        for texts in batches:
            yield pa.array(
                [
                    _find_matches(text.as_py(), automaton)
                    for text in texts.cast(pa.large_binary())
                ],
                _MATCHES_TYPE,
            )

    # Marked so, the scan is not repeated for a filter on its result.
    return F.arrow_udf(scan, from_arrow_type(_MATCHES_TYPE)).asNondeterministic()(
        readable(TEXT)
    )


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _find_matches(
    text: bytes, automaton: ahocorasick.Automaton
) -> tuple[int, list[str], list[tuple[int, ...]]]:
    words = _split_words(text)
    normalised = f" {b' '.join(words).decode()} "
    item_ids, is_hit = set(), bytearray(len(words))
    counted_to = end_word = 0
    for closing_space, (length, own_ids) in (
        automaton.iter(normalised) if len(automaton) else ()
    ):
        end_word += normalised.count(" ", counted_to, closing_space)
        counted_to = closing_space
        is_hit[end_word - length : end_word] = b"\1" * length
        item_ids.update(own_ids)
    if not item_ids:
        return len(words), [], []
    places = np.fromiter(
        (word.span() for word in _WORD.finditer(text.decode())),
        (np.int64, 2),
        len(words),
    )
    runs = (run.span() for run in re.finditer(b"\1+", is_hit))
    return (
        len(words),
        sorted(item_ids),
        [(places[first, 0], places[end - 1, 1], first, end) for first, end in runs],
    )
