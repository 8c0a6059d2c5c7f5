"""Extract the main text of web pages using maximum subsequence segmentation.

Words have positive scores and tags negative ones, and a linear scan finds the highest-scoring run (Pasternack and
Roth, "Extracting Article Text from the Web with Maximum Subsequence Segmentation", 2009). Scores are learned from
labelled pages: a word scores the probability that tokens with its feature are content, and a tag scores the log of
that probability. Tags between paragraphs therefore have a negligible penalty, while tags that only surround
articles outweigh many words.

A token's feature is its (kind, zone, side) tuple. The side indicates whether the token is inside or outside the
elements marked up as the article, including their headline. Pages without article markup are scored using counts
aggregated over all sides.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from duebook.llm.batches import apply_text_udf
from duebook.llm.html_tokens import (
    BLOCK_TAGS,
    FURNITURE,
    LAYOUT_TAGS,
    LINK,
    LIST_TAGS,
    PLAIN,
    PROSE,
    WORDS,
    Element,
    Token,
    tokenize,
)

# Prior content probabilities for each feature, and the strength of the prior as a token pseudocount.
PRIOR_BY_ZONE = {PROSE: 0.95, PLAIN: 0.6, LINK: 0.1, FURNITURE: 0.001}
LAYOUT_TAG_PRIOR = 0.05
LIST_TAG_PRIOR = 0.8
BOILERPLATE_TAG_PRIOR = 0.2
TAG_INSIDE_ARTICLE_PRIOR = 0.9
WORDS_OUTSIDE_ARTICLE_PRIOR = 0.001
PRIOR_TOKENS = 5

INSIDE = "inside"
OUTSIDE = "outside"
UNMARKED = "unmarked"

_INLINE = "inline"
_FEATURE_COLUMNS = ("kind", "zone", "side")
_TOKEN_COUNTS_TYPE = pa.list_(
    pa.struct(
        {
            **dict.fromkeys(_FEATURE_COLUMNS, pa.string()),
            "content": pa.int64(),
            "tokens": pa.int64(),
        }
    )
)


@dataclass(frozen=True)
class TokenWeights:
    """Content and total token counts from labelled pages, keyed by (kind, zone, side)."""

    counts: Mapping[tuple[str, str, str], tuple[int, int]] = field(default_factory=dict)

    def weight(self, kind: str, zone: str, side: str = UNMARKED) -> float:
        content_count, total_count = self.counts.get((kind, zone, side), (0, 0))
        probability = (content_count + PRIOR_TOKENS * _get_prior(kind, zone, side)) / (
            total_count + PRIOR_TOKENS
        )
        return probability if kind == WORDS else math.log(probability)


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the slice with the largest positive sum, or an empty slice. Ties go to the earliest, then the shortest."""
    best = slice(0, 0)
    best_total = 0.0
    start = 0
    total = 0.0
    for index, score in enumerate(scores):
        if total <= 0:
            start, total = index, 0.0
        total += score
        if total > best_total:
            best, best_total = slice(start, index + 1), total
    return best


def fit_token_weights(
    pages: DataFrame, label_col: str | None = None, max_pages: int = 5_000
) -> TokenWeights:
    """Fit token weights on about ``max_pages`` pages, sampled by a hash of ``page_id``.

    ``label_col`` holds each page's ground-truth main text. Unlabelled pages fall back to their article markup and
    are skipped if they have none. If no page can be labelled, only the priors are used.
    """

    def count_tokens(html: pa.Array, labels: pa.Array) -> pa.Array:
        return pa.array(
            map(_count_tokens_by_feature, html.to_pylist(), labels.to_pylist()),
            _TOKEN_COUNTS_TYPE,
        )

    sample = pages.where(
        F.pmod(F.xxhash64("page_id"), F.lit(max(pages.count(), 1))) < max_pages
    )
    counts = apply_text_udf(
        count_tokens,
        from_arrow_type(_TOKEN_COUNTS_TYPE),
        "html",
        label_col or F.lit(""),
    )
    totals = (
        sample.select(F.inline_outer(counts))
        .groupBy(*_FEATURE_COLUMNS)
        .sum("content", "tokens")
        .collect()
    )
    return TokenWeights(
        {
            row[: len(_FEATURE_COLUMNS)]: row[len(_FEATURE_COLUMNS) :]
            for row in totals
            if row.kind
        }
    )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add the main ``text`` of each full ``html`` document, and its length in code points as ``n_chars``.

    The text consists of the blocks that overlap the highest-scoring run, excluding boilerplate. Character references
    are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line. Null, empty and
    boilerplate-only pages produce an empty string. Rows are processed independently, so duplicates are preserved.
    """

    def extract(html: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_page_text(page, weights) for page in html.to_pylist()],
            pa.string(),
        )

    extracted = pages.withColumn("text", apply_text_udf(extract, "string", "html"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _extract_page_text(html: str, weights: TokenWeights) -> str:
    tokens = _tokenize_for_scoring(html)
    article_blocks = _find_article_blocks(tokens)
    best_run = tokens[
        find_max_subarray(
            token.size * weights.weight(*_get_token_feature(token, article_blocks))
            for token in tokens
        )
    ]
    selected_blocks = (
        range(best_run[0].block, best_run[-1].block + 1) if best_run else ()
    )
    return "\n\n".join(
        text
        for block, text in _get_block_texts(tokens).items()
        if block in selected_blocks
    )


def _tokenize_for_scoring(html: str) -> list[Token]:
    """Tokenize a page, dropping tags nested inside boilerplate.

    Only a boilerplate element's own two tags are penalised, so a run can span it however much markup it contains.
    """
    return [
        token
        for token in tokenize(html)
        if token.kind == WORDS or token.element.parent.zone != FURNITURE
    ]


def _get_block_texts(tokens: Sequence[Token]) -> dict[int, str]:
    content_tokens = (token for token in tokens if token.element.zone != FURNITURE)
    block_words = {
        block: "".join(token.text for token in group).split()
        for block, group in groupby(content_tokens, lambda t: t.block)
    }
    return {block: " ".join(words) for block, words in block_words.items() if words}


def _get_token_feature(token: Token, article_blocks: range) -> tuple[str, str, str]:
    """Return a token's (kind, zone, side). Inline and unknown tags share one kind to limit feature cardinality."""
    has_own_kind = token.kind == WORDS or token.element.name in BLOCK_TAGS
    # Count the article's opening tag as outside, or the same tag would also learn a high penalty between sections.
    is_opening = token.block == article_blocks.start and token.kind in BLOCK_TAGS
    side = (
        INSIDE
        if token.block in article_blocks and not is_opening
        else OUTSIDE if article_blocks else UNMARKED
    )
    return token.kind if has_own_kind else _INLINE, token.element.zone, side


def _get_prior(kind: str, zone: str, side: str) -> float:
    tag = kind.removeprefix("/")
    if kind == WORDS:
        return WORDS_OUTSIDE_ARTICLE_PRIOR if side == OUTSIDE else PRIOR_BY_ZONE[zone]
    if side == INSIDE:
        return TAG_INSIDE_ARTICLE_PRIOR
    if zone == FURNITURE:
        return BOILERPLATE_TAG_PRIOR
    if tag in LAYOUT_TAGS:
        return LAYOUT_TAG_PRIOR
    return LIST_TAG_PRIOR if tag in LIST_TAGS else PRIOR_BY_ZONE[zone]


def _count_tokens_by_feature(html: str, known_text: str) -> list[tuple]:
    """Count content and total tokens per feature on one labelled page, both per side and across all sides."""
    tokens = _tokenize_for_scoring(html)
    article_blocks = _find_article_blocks(tokens)
    content_blocks = (
        _match_labelled_blocks(tokens, known_text) if known_text else article_blocks
    )
    text_indices = [
        index
        for index, token in enumerate(tokens)
        if _is_text(token) and token.block in content_blocks
    ]
    content_counts = Counter()
    total_counts = Counter()
    for index, token in enumerate(tokens if text_indices else ()):
        is_content = text_indices[0] <= index <= text_indices[-1] and (
            token.kind != WORDS or _is_text(token)
        )
        for feature in {
            _get_token_feature(token, article_blocks),
            _get_token_feature(token, range(0)),
        }:
            total_counts[feature] += token.size
            content_counts[feature] += token.size * is_content
    return [
        (*feature, content_counts[feature], count)
        for feature, count in total_counts.items()
    ]


def _is_text(token: Token) -> bool:
    return token.kind == WORDS and token.size > 0 and token.element.zone != FURNITURE


def _match_labelled_blocks(tokens: Sequence[Token], known_text: str) -> set[int]:
    """Return the run of blocks that best matches the lines of the page's ground-truth text."""
    lines = {" ".join(line.split()) for line in known_text.splitlines()}
    blocks = _get_block_texts(tokens)
    return set(
        list(blocks)[
            find_max_subarray(
                len(text) if text in lines else -len(text) for text in blocks.values()
            )
        ]
    )


def _find_article_blocks(tokens: Sequence[Token]) -> range:
    """Return the article's block range: sibling elements tagged or named as an article, plus their headline.

    A sibling group qualifies if it contains a headline or at least a third of the page's words. The group with the
    most words is selected, but ``article`` elements with at least a third of the words take priority.
    """
    word_counts = [0] * (tokens[-1].block + 1 if tokens else 0)
    starts: dict[Element, int] = {}
    siblings: dict[tuple[Element, str], dict[Element, range]] = {}
    for token in tokens:
        element = token.element
        start = starts.setdefault(element, token.block)
        word_counts[token.block] += token.size * (
            _is_text(token) and element.zone != LINK
        )
        if (
            element.is_article
            and element.zone != FURNITURE
            and token.kind.startswith("/")
        ):
            siblings.setdefault((element.parent, element.name), {})[element] = range(
                start, token.block
            )
    prefix_sums = [0, *accumulate(word_counts)]

    def count_words(*spans: range) -> int:
        return sum(prefix_sums[span.stop] - prefix_sums[span.start] for span in spans)

    def has_enough_words(*spans: range) -> bool:
        return 3 * count_words(*spans) >= prefix_sums[-1]

    def rank(parts: Mapping[Element, range]) -> tuple[bool, int]:
        return next(iter(parts)).name == "article" and has_enough_words(
            *parts.values()
        ), count_words(*parts.values())

    candidates = [
        group
        for group in siblings.values()
        if has_enough_words(*group.values()) or any(part.has_headline for part in group)
    ]
    if not candidates:
        return range(0)
    parts = max(candidates, key=rank)
    main = max(parts, key=lambda part: count_words(parts[part]))

    def is_teaser(part: Element) -> bool:
        return not count_words(parts[part]) or (
            part.has_headline
            and main.has_headline
            and not has_enough_words(parts[part])
        )

    article_parts = [part for part in parts if part is main or not is_teaser(part)]
    start, stop = parts[article_parts[0]].start, parts[article_parts[-1]].stop
    if not any(part.has_headline for part in article_parts):
        # Skip headlines inside a preceding article, since they belong to that article.
        article_spans = [
            span
            for group in siblings.values()
            for part, span in group.items()
            if part.name == "article"
        ]
        search_start = max(
            (span.stop for span in article_spans if span.stop <= start), default=0
        )
        headlines = (
            block
            for element, block in starts.items()
            if element.name == "h1" and element.zone != FURNITURE
        )
        start = max(
            (block for block in headlines if search_start <= block < start),
            default=start,
        )
    return range(start, stop)
