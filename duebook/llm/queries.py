"""Queries that run each operator on a directory of tables with production settings.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url, html)
and ``benchmark`` (item_id, text). Training jobs hold out a fixed fraction of the documents and flag those rows, so
accuracy can be evaluated directly from the output.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.errors import ConfigurationError
from duebook.llm import (
    chat,
    decontamination,
    html_text,
    language,
    lines,
    near_duplicates,
    packing,
    toxicity,
)
from duebook.llm.columns import DOC_ID, TEXT
from duebook.llm.linear import fit_platt_scaling
from duebook.llm.quality_ranking import (
    MAX_PAIRS,
    fit_ranker,
    pairs_from_labels,
    rank_documents,
    strength,
)
from duebook.llm.quality_rules import apply_quality_rules, fit_quality_model
from duebook.llm.training_sets import sample_labels, with_texts
from duebook.sources.scratch import stage
from duebook.sources.tables import Source, open_tables

TOKENIZER_FILE = "byte_bpe_50k.json"
GOOD_QUALITY_THRESHOLD = 0.3

# DuckDB SQL equivalent of benchmark_overlap, without the spans column.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true, item_id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents)
        AS both_tables(is_item, id, text)
), sized AS (
    SELECT *, least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, size, unnest(range(len(words) - size + 1)) AS place,
        unnest([array_to_string(words[i + 1 : i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS wording
    FROM (FROM sized UNION ALL FROM texts, (SELECT DISTINCT size FROM sized) WHERE NOT is_item)
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (
        SELECT own.id, item.id::VARCHAR AS item_id, unnest(range(own.place, own.place + own.size)) AS word
        FROM windows own JOIN windows item USING (wording) WHERE item.is_item AND NOT own.is_item
    ) GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's probabilities for three abuse categories and overall toxicity, and its classification."""
    tables = open_tables(spark, source)
    documents = tables["documents"].select(DOC_ID, TEXT)
    labels = toxicity.split_into_categories(
        documents, tables["labels"].filter(~_is_held_out(5, 0))
    )
    classifier_chain = toxicity.fit_chain(
        documents, labels, [*toxicity.SEED_WORDS, "toxic"]
    )
    return (
        toxicity.score_toxicity(documents, classifier_chain)
        .drop(TEXT)
        .withColumn("held_out", _is_held_out(5, 0))
    )


def document_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's predicted language, its probability, and whether the prediction is ambiguous."""
    documents = open_tables(spark, source)["documents"]
    model = language.fit_language_model(documents.filter(~_is_held_out(3, 1)))
    texts = documents.select(DOC_ID, _is_held_out(3, 1).alias("held_out"), TEXT)
    return language.identify_languages(texts, model).drop(TEXT)


def page_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each page's main text, using token weights fitted on pages with explicit article markup."""
    pages = open_tables(spark, source)["pages"]
    extracted = html_text.extract_main_text(pages, html_text.fit_token_weights(pages))
    return extracted.select("page_id", "url", "text", "n_chars")


def quality_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the rules and classifier."""
    tables = open_tables(spark, source)
    documents = tables["documents"].select(DOC_ID, TEXT)
    model = fit_quality_model(documents, tables["labels"].filter(~_is_held_out(5, 0)))
    return (
        apply_quality_rules(documents, model)
        .drop(TEXT)
        .withColumn("held_out", _is_held_out(5, 0))
    )


def compute_chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output.

    SHA-256 needs the full conversation, so this report aggregates the parsed parts by conversation. Formatting and
    round-trip parsing run before the aggregation, so they remain distributed by part.
    """
    template = chat.ChatTemplate()
    parts = chat.format_conversations(conversations, template)
    parts = parts.withColumn("turns", template.parse(F.col(TEXT)))
    transcript = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn[TEXT], F.lit(""))
    )
    parsed_part = F.struct(
        F.col("part").isNull().alias("is_last"),
        "part",
        F.array_join(transcript, "").alias("transcript"),
        chat.extract_loss_text(F.col(TEXT), F.col("loss_spans"), template).alias(
            "trained"
        ),
    )
    sorted_parts = F.array_sort(F.collect_list(parsed_part))
    loss_text = F.array_join(sorted_parts["trained"], "")
    return parts.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sha2(F.array_join(sorted_parts["transcript"], ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.sum(F.length(TEXT)).alias("formatted_chars"),
        F.max("escape_level").alias("escape_level"),
    )


def quality_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's Bradley-Terry strength, calibrated quality probability and quantile filter result.

    The cutoff quantile is the fraction of low-quality documents in the training labels.
    """
    tables = open_tables(spark, source)
    documents = tables["documents"]
    labels = tables["labels"].filter(~_is_held_out(5, 0))
    is_good = F.col("quality") == 1
    sample = stage(sample_labels(labels, ["quality"], MAX_PAIRS))
    ranker = fit_ranker(documents, pairs_from_labels(sample, is_good))
    slope, offset = fit_platt_scaling(
        with_texts(sample, documents), strength(ranker), is_good
    )
    (low_quality_fraction,) = labels.agg(
        F.zeroifnull(F.avg((~is_good).cast("int")))
    ).first()

    score = 1 / (1 + F.exp(-(slope * F.col("strength") + offset)))
    return rank_documents(documents, ranker, low_quality_fraction).select(
        DOC_ID,
        _is_held_out(5, 0).alias("held_out"),
        score.alias("score"),
        (score >= GOOD_QUALITY_THRESHOLD).cast("int").alias("predicted"),
        "strength",
        "cutoff",
        "kept",
    )


def packed_pieces(
    spark: SparkSession, source: Source, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    sequences = packing.pack_documents(
        open_tables(spark, source)["documents"], resolve_tokenizer_path(tokenizer_dir)
    )
    pieces = packing.explode_pieces(sequences).withColumn("ids_crc32", F.crc32("ids"))
    return pieces.select(
        DOC_ID, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def simhash_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicates.find_near_duplicate_groups(
        open_tables(spark, source)["documents"]
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate lines across the corpus, keeping first occurrences, and count the lines removed per document."""
    return lines.dedup_lines(
        open_tables(spark, source)["documents"].select(DOC_ID, TEXT)
    )


def benchmark_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count, matched items and matched spans."""
    tables = open_tables(spark, source)
    windows = decontamination.build_benchmark_windows(tables["benchmark"])
    ranges = F.transform(
        "spans", lambda span: F.concat_ws("-", span["start"], span["end"])
    )
    return decontamination.find_contamination(
        tables["documents"].select(DOC_ID, TEXT), windows
    ).select(
        DOC_ID,
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.array_join(ranges, ",").alias("spans"),
    )


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> Path:
    """Return the path of the packing tokenizer in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigurationError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return Path(directory, TOKENIZER_FILE)


def _is_held_out(folds: int, fold: int) -> Column:
    return (F.crc32(F.col(DOC_ID).cast("string")) % folds).eqNullSafe(fold)
