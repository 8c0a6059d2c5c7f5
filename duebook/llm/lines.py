"""Corpus-wide removal of exact and near-duplicate lines, implemented entirely with Spark expressions.

Each line is normalised to its lower-cased alphabetic tokens joined by spaces, ignoring case, digits, punctuation and
whitespace. Each distinct normalised line is a graph *node*. Two nodes share an edge if their edit similarity,
``1 - Levenshtein distance / max length``, is at least ``min_similarity``. Only the first occurrence in the corpus
is kept for each connected component.

Candidate pairs come from equi-joins on MinHash LSH bands of character n-grams. Every edge is verified, but recall is
probabilistic: a pair that shares two thirds of its n-grams is almost always found, one that shares half is found
95% of the time, and one with typos in most of its words is often missed.

A cluster of near-duplicates is never expanded into all its pairs. Nodes are first compared with their neighbours in
sorted order, which connects most of a cluster at linear cost. A search of all bands then finds the buckets in which
a node has a candidate in another component, and its text is shuffled only to those. Candidates are verified inside
the join, which emits only edges, so no candidate match is lost and the candidate pairs are never materialised. Lines
that are similar but below the threshold still cost one comparison per pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.llm.columns import TEXT, deduplicate_and_key, let, temp_column_name
from duebook.llm.minhash import (
    BANDS,
    GRAM,
    SIGNATURE,
    SKETCH,
    count_matching_hashes,
    banded,
    is_first_shared_band,
    minhash,
    with_sketch,
)
from duebook.llm.settings import setting
from duebook.llm.tiles import BUCKET, SLICE_ROWS, tile_skewed_buckets
from duebook.operators.graph import component_roots
from duebook.operators.skew import salted_join
from duebook.sources.scratch import stage

MIN_SIMILARITY = 0.8

_LETTER = r"\p{IsAlphabetic}"
# "place" is a (document, line number) position. A normalised line is keyed by two hashes and length, and has a node id.
_PLACE = "place"
_DIGEST = "digest"
_LENGTH = "length"
_NODE = "node"
_LINE_KEY_COLUMNS = [_DIGEST, "second_digest", _LENGTH]
# Long lines share many short n-grams by chance, so n starts at 2 and grows by one above each of these lengths.
_GRAM_STEPS = (20, 50, 200, 800, 3_200)
# Pairs with fewer matching sketch hashes share under a third of their n-grams and are treated as chance collisions.
_MIN_MATCHING_HASHES = 24
# Candidates with fewer matching hashes rarely match, so aligning them only pays off above this length. Performance only.
_LIKELY_AGREEMENTS, _LONG_LENGTH = 48, 3_200
# Shuffle budget per pass: this many entries per signature in the corpus, or this many in total, whichever is larger.
_PASS_BANDS, _PASS_ENTRIES = 8, 4_000_000
# Text length with the same shuffle size as one bucket entry or signature.
_ENTRY_LENGTH = 64
# Performance only: the number of bands searched for adjacent candidates, and the alignment lookahead in words.
_NEIGHBOUR_BANDS, _LOOKAHEAD = 4, 1_024
# Up to this length, which covers most false positives, the exact edit distance is cheaper than any shortcut.
_SHORT_LENGTH = 128
# A rank orders components by size: it packs the root id into the low bits and log2 of the size from this bit up.
_SIZE_BIT = 57
# Components at or above this rank have at least 64 nodes, which is too many for a self-join.
_LARGE_RANK = 6 << _SIZE_BIT
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Maximum number of 64-bit cells in the line lookup's bitmap filter, regardless of the number of lines.
_FILTER_CELLS = 2**20


def dedup_lines(
    documents: DataFrame,
    *,
    min_similarity: float = MIN_SIMILARITY,
    count_as: str | None = "n_removed",
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add the number removed as the column ``count_as``, if set.

    Lines are split on ``\\n``. The earliest occurrence in the document with the lowest id is kept; ties on id are
    broken by a text hash, and null ids sort last. Kept lines are unchanged, and lines without letters are always
    kept. A document whose lines are all removed is kept with an empty text, and null texts stay null. Rows with the
    same id and text are deduplicated to one row.
    """
    documents, key = deduplicate_and_key(documents)
    lines = documents.select(
        key.alias("document"),
        F.posexplode(F.split(TEXT, "\n")).alias("line_no", "line"),
    )
    # Have Spark delete each step's shuffle files once its result is staged, so disk usage doesn't grow across passes.
    with setting(documents.sparkSession, _SHUFFLE_CLEANUP, "true"):
        first_occurrences = _find_first_occurrences(lines, min_similarity, slice_rows)
        key_col = temp_column_name()
        keep_col = temp_column_name()
        removed_col = temp_column_name()
        by_document = stage(
            first_occurrences.groupBy("document")
            .agg(F.collect_list("line_no"))
            .toDF(key_col, keep_col)
        )

    def line_numbers_except(doc_lines: Column, excluded_col: str) -> Column:
        return F.array_except(
            F.sequence(F.lit(0), F.size(doc_lines) - 1),
            F.coalesce(excluded_col, F.array()),
        )

    def find_duplicates(doc_lines: Column) -> Column:
        return F.filter(
            line_numbers_except(doc_lines, keep_col),
            lambda line_no: F.lower(F.get(doc_lines, line_no)).rlike(_LETTER),
        )

    def remove_duplicates(doc_lines: Column) -> Column:
        return F.array_join(
            F.transform(
                line_numbers_except(doc_lines, removed_col),
                lambda line_no: F.get(doc_lines, line_no),
            ),
            "\n",
        )

    text = F.when(
        F.array_size(removed_col) > 0, let(F.split(TEXT, "\n"), remove_duplicates)
    ).otherwise(F.col(TEXT))
    count_column = (
        {count_as: F.zeroifnull(F.array_size(removed_col))} if count_as else {}
    )
    # The line number lists grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    joined_df = documents.join(
        by_document.hint("shuffle_hash"), key == F.col(key_col), "left"
    )
    joined_df = joined_df.withColumn(
        removed_col, let(F.split(TEXT, "\n"), find_duplicates)
    )
    return joined_df.withColumns({TEXT: text, **count_column}).drop(
        key_col, keep_col, removed_col
    )


def normalize_line(line: Column) -> Column:
    """Lower-case a line and join its alphabetic tokens with single spaces."""
    # Match words already separated by single spaces as one phrase, to avoid extracting each word separately.
    phrase_pattern = f"{_LETTER}+(?: {_LETTER}+)*+"
    return F.array_join(
        F.regexp_extract_all(F.lower(line), F.lit(phrase_pattern), 0), " "
    )


def is_similar(
    one: Column, another: Column, min_similarity: float, likely: Column | bool = True
) -> Column:
    """Check whether two texts of single-space-separated words have an edit similarity of at least ``min_similarity``.

    Levenshtein distance takes quadratic time, so long texts skip it when an upper bound already confirms the match:
    first positional word substitution, then greedy alignment. Common leading and trailing words are stripped, which
    doesn't change the distance. Alignment is expensive and can only confirm a match, so it runs only on ``likely`` pairs.
    """
    max_edits = F.floor(
        F.greatest(F.length(one), F.length(another)) * (1 - min_similarity) + 1e-9
    ).cast("int")

    def make_pair(left: Column, right: Column) -> Column:
        return F.struct(left.alias("left"), right.alias("right"))

    def strip_prefix_and_reverse(words: Column) -> Column:
        def reverse_from(start: Column) -> Column:
            return make_pair(
                *(
                    F.reverse(F.slice(words[side], start, F.size(words[side])))
                    for side in ("left", "right")
                )
            )

        matches = F.array_append(
            F.zip_with(words["left"], words["right"], F.equal_null), False
        )
        return let(F.array_position(matches, False).cast("int"), reverse_from)

    def is_within_max_edits(trimmed: Column) -> Column:
        upper_bound = _aligning_cost(trimmed["left"], trimmed["right"])
        # Keep each word's trailing space, so the space also counts as an edit when one side has no words left.
        left, right = (
            F.array_join(F.array_append(trimmed[side], ""), " ")
            for side in ("left", "right")
        )
        return (F.lit(likely) & (upper_bound <= max_edits)) | (
            F.call_function("levenshtein", left, right, max_edits) >= 0
        )

    def are_words_similar(words: Column) -> Column:
        upper_bound = _substitution_cost(words["left"], words["right"])
        return (upper_bound <= max_edits) | let(
            let(strip_prefix_and_reverse(words), strip_prefix_and_reverse),
            is_within_max_edits,
        )

    long_text_match = let(
        make_pair(F.split(one, " "), F.split(another, " ")), are_words_similar
    )
    short_text_match = F.call_function("levenshtein", one, another, max_edits) >= 0
    return F.when(F.length(one) <= _SHORT_LENGTH, short_text_match).otherwise(
        long_text_match
    )


def _substitution_cost(left: Column, right: Column) -> Column:
    """Return an upper bound on the edit distance of two word arrays by substituting mismatches at each position."""

    def word_cost(one: Column, another: Column) -> Column:
        return F.when(one == another, 0).otherwise(
            F.greatest(F.length(one), F.length(another)) + 1
        )

    return F.aggregate(
        F.array_remove(F.zip_with(left, right, word_cost), 0),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def _aligning_cost(left: Column, right: Column) -> Column:
    """Return an upper bound on the edit distance of two word arrays using a single-pass greedy alignment.

    On a mismatch, one side skips ahead to the other's next word trigram. If none is found, one word is substituted.
    """

    def hash_trigrams(words: Column) -> Column:
        return F.transform(
            words,
            lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
        )

    # The state is [left words consumed, right words consumed, accumulated cost].
    def apply_edit(state: Column, skip: Column) -> Column:
        skipped = (
            F.slice(words, state[side] + 1, skip[side])
            for side, words in enumerate((left, right))
        )
        cost = F.greatest(
            *(
                F.length(F.array_join(F.array_append(words, ""), " "))
                for words in skipped
            )
        )
        return F.array(state[0] + skip[0], state[1] + skip[1], state[2] + cost)

    def align(trigrams: Column) -> Column:
        def advance(state: Column, _: Column) -> Column:
            def gap(side: int) -> Column:
                lookahead = F.slice(trigrams[side], state[side] + 2, _LOOKAHEAD)
                return F.array_position(
                    lookahead, F.get(trigrams[1 - side], state[1 - side])
                ).cast("int")

            skip = F.when(gap(0) > 0, F.array(gap(0), F.lit(0))).when(
                gap(1) > 0, F.array(F.lit(0), gap(1))
            )
            edited_state = let(
                skip.otherwise(F.lit([1, 1])),
                lambda skip_counts: apply_edit(state, skip_counts),
            )
            is_match = F.equal_null(F.get(left, state[0]), F.get(right, state[1]))
            return F.when(
                is_match, F.array(state[0] + 1, state[1] + 1, state[2])
            ).otherwise(edited_state)

        sizes = F.array(F.size(left), F.size(right))
        return F.aggregate(
            left, F.lit([0, 0, 0]), advance, lambda state: apply_edit(state, sizes)[2]
        )

    return let(F.array(hash_trigrams(left), hash_trigrams(right)), align)


def _gram_size(length: Column) -> Column:
    return sum(
        ((length > threshold).cast("int") for threshold in _GRAM_STEPS), F.lit(2)
    )


def _find_first_occurrences(
    lines: DataFrame, min_similarity: float, slice_rows: int
) -> DataFrame:
    """Return the ``document`` and ``line_no`` of the first line in each connected component."""
    distinct_lines = stage(_compute_line_signatures(lines, min_similarity))
    positions = distinct_lines.filter(F.col(GRAM) == _gram_size(F.col(_LENGTH)))
    positions = positions.select(_NODE, F.struct("document", "line_no").alias(_PLACE))
    signatures = distinct_lines.drop("document", "line_no")

    def lookup_texts(nodes: DataFrame) -> DataFrame:
        return _lookup_normalized_lines(
            lines, stage(positions.join(nodes, _NODE, "left_semi"))
        )

    candidates = stage(
        _find_adjacent_candidates(signatures, min_similarity, slice_rows)
    )
    texts = stage(
        lookup_texts(
            candidates.select(
                F.explode(F.array(_NODE, "other_node")).alias(_NODE)
            ).distinct()
        )
    )
    # A broadcast join would run all verification in the few tasks that read the candidate pairs.
    other_texts = texts.toDF("other_node", "other_form").hint("merge")
    text_pairs = salted_join(
        salted_join(candidates, texts, [_NODE]),
        other_texts,
        ["other_node"],
        keys_from=candidates,
    )
    edges = text_pairs.filter(
        is_similar(F.col("form"), F.col("other_form"), min_similarity)
    )
    components = component_roots(edges.select(_NODE, "other_node"))
    cross_edges = _find_cross_component_pairs(
        signatures, components, lookup_texts, min_similarity, slice_rows
    )

    def merge_by_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
        with_roots = nodes.join(roots, _NODE, "left")
        return with_roots.groupBy(F.coalesce("root", _NODE).alias(_NODE)).agg(
            F.min(_PLACE).alias(_PLACE)
        )

    return merge_by_root(
        merge_by_root(positions, components), component_roots(cross_edges)
    ).select(f"{_PLACE}.*")


def _compute_line_signatures(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return each normalised line's ``node``, first position and ``length``, with one signature per ``gram`` size."""
    length = F.col(_LENGTH)
    normalized_df = lines.withColumn("form", normalize_line(F.col("line")))
    normalized_df = normalized_df.withColumns(
        dict(
            zip(
                _LINE_KEY_COLUMNS,
                (F.xxhash64("form"), F.hash("form"), F.length("form")),
            )
        )
    )
    # Drop exact duplicates before computing signatures. MinHash also groups by the line key, avoiding a second shuffle.
    first_position = F.min(F.struct("document", "line_no")).alias(_PLACE)
    nodes = normalized_df.groupBy(*_LINE_KEY_COLUMNS).agg(
        first_position, F.first("form").alias("form")
    )
    nodes = nodes.select(
        F.monotonically_increasing_id().alias(_NODE),
        f"{_PLACE}.*",
        *_LINE_KEY_COLUMNS,
        "form",
    )
    # Also compute a signature for the n-gram size of every shorter line that this line could match.
    gram_sizes = F.when(
        length > 0,
        F.sequence(_gram_size(F.floor(length * min_similarity)), _gram_size(length)),
    )
    signatures = minhash(
        nodes.withColumn(GRAM, F.explode(gram_sizes)),
        "form",
        _NODE,
        "document",
        "line_no",
        *_LINE_KEY_COLUMNS,
    )
    return signatures.select(_NODE, "document", "line_no", _LENGTH, GRAM, *SIGNATURE)


def _is_candidate_pair(one: str, other: str, min_similarity: float) -> Column:
    """Check whether two entries pass the length and sketch filters. ``one`` and ``other`` are column name prefixes."""
    lengths = F.col(one + _LENGTH), F.col(other + _LENGTH)
    lengths_compatible = (
        F.least(*lengths) >= F.greatest(*lengths) * min_similarity - 1e-6
    )
    return (
        count_matching_hashes(one, other) >= _MIN_MATCHING_HASHES
    ) & lengths_compatible


def _find_adjacent_candidates(
    signatures: DataFrame, min_similarity: float, slice_rows: int
) -> DataFrame:
    """Return candidate pairs (``node``, ``other_node``) that are adjacent in a bucket of the first few bands."""
    entries = tile_skewed_buckets(
        banded(signatures, range(_NEIGHBOUR_BANDS), BUCKET),
        _NODE,
        slice_rows,
        all_pairs=False,
    )
    # Sort each bucket differently, so a node gets different neighbours in each.
    window = Window.partitionBy(BUCKET).orderBy(F.xxhash64(BUCKET, _NODE))
    lag_columns = {
        f"other_{name}": F.lag(name).over(window) for name in (_NODE, _LENGTH, *SKETCH)
    }
    candidates = entries.withColumns(lag_columns).filter(
        _is_candidate_pair("", "other_", min_similarity)
    )
    node_cols = _NODE, "other_node"
    return (
        candidates.select(F.least(*node_cols), F.greatest(*node_cols))
        .toDF(*node_cols)
        .distinct()
    )


def _find_cross_component_pairs(
    signatures: DataFrame,
    components: DataFrame,
    lookup_texts: Callable[[DataFrame], DataFrame],
    min_similarity: float,
    slice_rows: int,
) -> DataFrame:
    """Return pairs (``root``, ``other_root``) of separate ``components`` that have a verified match in any band."""
    root = F.col("root")
    rank = F.shiftleft(F.floor(F.log2(F.count("*") + 1)), _SIZE_BIT) + root
    root_ranks = components.groupBy(root).agg(rank.alias("rank"))
    node_ranks = (
        salted_join(components, root_ranks, ["root"])
        .select(_NODE, "rank")
        .union(root_ranks)
    )
    ranked_df = stage(
        signatures.join(node_ranks, _NODE, "left").withColumn(
            "rank", F.coalesce("rank", _NODE)
        )
    )
    entries_per_pass = max(_PASS_BANDS * ranked_df.count(), _PASS_ENTRIES)

    candidates = stage(
        _find_candidate_buckets(ranked_df, entries_per_pass, min_similarity, slice_rows)
    )
    members = (
        with_sketch(ranked_df)
        .join(candidates, [_NODE, *SKETCH])
        .join(lookup_texts(candidates.select(_NODE).distinct()), _NODE)
    )
    members = (
        stage(members)
        .withColumn("signature", F.array(*SIGNATURE))
        .drop(GRAM, *SIGNATURE)
    )
    shuffle_size = (
        members.agg(
            F.sum(F.size("buckets") * (2 + F.col(_LENGTH) / _ENTRY_LENGTH))
        ).first()[0]
        or 0
    )

    root_pairs = components.select(root, root.alias("other_root")).limit(0)
    for bands in _split_bands_into_passes(shuffle_size, entries_per_pass):
        entries = _filter_by_bands(
            members.withColumn(BUCKET, F.explode("buckets")).drop("buckets"), bands
        )
        edges = _find_similar_rank_pairs(
            _tile_entries(entries, slice_rows), min_similarity
        )
        root_pairs = root_pairs.union(
            stage(
                edges.select(
                    *(
                        (edges[name] % 2**_SIZE_BIT).alias(name)
                        for name in edges.columns
                    )
                )
            )
        )
    return root_pairs.distinct()


def _split_bands_into_passes(num_entries: float, entries_per_pass: int) -> list[range]:
    """Distribute the bands round-robin across as many passes as the entry count requires."""
    num_passes = min(math.ceil(num_entries / entries_per_pass), BANDS)
    return [range(start, BANDS, num_passes) for start in range(num_passes)]


def _filter_by_bands(entries: DataFrame, bands: range) -> DataFrame:
    return entries.filter(F.pmod(BUCKET, F.lit(BANDS)).isin(*bands))


def _tile_entries(entries: DataFrame, slice_rows: int) -> DataFrame:
    """Split skewed buckets into tiles, keeping each entry's original bucket in ``untiled``."""
    return tile_skewed_buckets(
        entries.withColumn("untiled", F.col(BUCKET)), _NODE, slice_rows
    )


def _find_candidate_buckets(
    ranked_df: DataFrame, entries_per_pass: int, min_similarity: float, slice_rows: int
) -> DataFrame:
    """Return, per ``node`` and sketch, the ``buckets`` that may contain a candidate from another component."""
    rank = F.col("rank")

    def stage_untiled(entries: DataFrame) -> DataFrame:
        return stage(
            entries.withColumn(BUCKET, F.col("untiled")).select(*empty_df.columns)
        )

    def semi_join_candidates(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        # Spark reuses the exchange only if the join needs the same rows and columns from both sides. The null-safe rank
        # comparison avoids an inferred not-null filter, and an always-true predicate prevents column pruning.
        is_cross_component = F.expr(
            f"one.{BUCKET} = other.{BUCKET} AND one.rank IS DISTINCT FROM other.rank"
        )
        is_distinct_entry = F.expr(
            f"one.{_NODE} != other.{_NODE} OR one.untiled != other.untiled"
        )
        join_condition = (
            is_cross_component
            & _is_candidate_pair("one.", "other.", min_similarity)
            & is_distinct_entry
        )
        return left_df.alias("one").join(
            right_df.alias("other").hint("merge"), join_condition, "left_semi"
        )

    def search_small_components(bands: range) -> DataFrame:
        entries = _tile_entries(
            banded(ranked_df, bands, BUCKET), slice_rows
        ).repartition(BUCKET)
        # A plain filter would be pushed below the shuffle, along with the join, which would prevent exchange reuse.
        small_df = entries.withColumn(
            "rank", F.explode(F.when(rank < _LARGE_RANK, F.array(rank)))
        )
        return stage_untiled(semi_join_candidates(small_df, entries))

    def search_large_components(bands: range) -> DataFrame:
        entries = _tile_entries(
            banded(large_df, bands, BUCKET).union(
                _filter_by_bands(small_candidates, bands)
            ),
            slice_rows,
        ).repartition(BUCKET)
        entries = entries.withColumn(
            "is_largest", rank == F.max(rank).over(Window.partitionBy(BUCKET))
        )
        # To avoid self-joining a large component, join each bucket's largest to the others and keep all of the others.
        largest_df = entries.filter("is_largest")
        others_df = entries.filter("NOT is_largest")
        return stage_untiled(
            semi_join_candidates(largest_df, others_df)
            .union(others_df)
            .filter(rank >= _LARGE_RANK)
        )

    empty_df = banded(ranked_df.limit(0), [0], BUCKET)
    large_df = ranked_df.filter(rank >= _LARGE_RANK)
    small_candidates = reduce(
        _union,
        map(
            search_small_components,
            _split_bands_into_passes(BANDS * ranked_df.count(), entries_per_pass),
        ),
        empty_df,
    )
    candidates = reduce(
        _union,
        map(
            search_large_components,
            _split_bands_into_passes(BANDS * large_df.count(), entries_per_pass),
        ),
        small_candidates,
    )
    return candidates.groupBy(_NODE, *SKETCH).agg(
        F.collect_set(BUCKET).alias("buckets")
    )


def _union(one: DataFrame, another: DataFrame) -> DataFrame:
    return one.union(another)


def _find_similar_rank_pairs(entries: DataFrame, min_similarity: float) -> DataFrame:
    """Return (``rank``, ``other_rank``) for similar entries in a bucket, verified only in their first shared band."""
    rank = F.col("rank")
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_first_band = is_first_shared_band(
        "one.signature", "other.signature", "one.untiled"
    )
    should_verify = _is_candidate_pair("one.", "other.", min_similarity) & is_first_band
    should_align = (count_matching_hashes("one.", "other.") >= _LIKELY_AGREEMENTS) | (
        F.col(f"one.{_LENGTH}") > _LONG_LENGTH
    )
    is_match = is_similar(
        F.col("one.form"), F.col("other.form"), min_similarity, should_align
    )
    join_condition = F.expr(f"one.{BUCKET} = other.{BUCKET}") & F.when(
        F.expr("one.rank < other.rank") & should_verify, is_match
    )

    def repartition_for_join(df: DataFrame, alias: str, *keys: str) -> DataFrame:
        # Verification is CPU-heavy per byte, so prevent both size-based partition coalescing and broadcast joins.
        return df.repartition(num_partitions, BUCKET, *keys).alias(alias).hint("merge")

    small_df = entries.filter(rank < _LARGE_RANK)
    large_df = entries.filter(rank >= _LARGE_RANK)
    small_matches = repartition_for_join(small_df, "one").join(
        repartition_for_join(small_df, "other"), join_condition
    )
    # One edge to a large component is enough, so use a semi join that stops at the first matching member.
    targets = large_df.select(BUCKET, rank.alias("other_rank")).distinct()
    probes = repartition_for_join(
        entries.join(targets, BUCKET).filter(rank < F.col("other_rank")),
        "one",
        "other_rank",
    )
    large_matches = probes.join(
        repartition_for_join(large_df, "other", "rank"),
        F.expr("other_rank = other.rank") & join_condition,
        "left_semi",
    )
    return (
        large_matches.select(rank, "other_rank")
        .union(small_matches.select("one.rank", "other.rank"))
        .distinct()
    )


def _lookup_normalized_lines(lines: DataFrame, positions: DataFrame) -> DataFrame:
    """Look up each ``node``'s normalised ``form`` by position. A bitmap drops most other lines before the shuffle."""
    cell = F.pmod(F.xxhash64(_PLACE), F.lit(_FILTER_CELLS))
    bit = F.expr(f"1L << int(xxhash64({_PLACE}) >>> 58)")
    bitmap = positions.groupBy(cell.alias("cell")).agg(F.bit_or(bit).alias("wanted"))
    keyed_lines = lines.select(F.struct("document", "line_no").alias(_PLACE), "line")
    is_in_bitmap = (cell == F.col("cell")) & (bit.bitwiseAND(F.col("wanted")) != 0)
    filtered_lines = keyed_lines.join(F.broadcast(bitmap), is_in_bitmap, "left_semi")
    return filtered_lines.join(positions, _PLACE).select(
        _NODE, normalize_line(F.col("line")).alias("form")
    )
