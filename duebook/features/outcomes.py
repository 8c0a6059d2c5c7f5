"""Label lookups for agent comments and the business ranking of contact outcomes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.errors import ConfigurationError
from duebook.functions.labels import in_label_set, map_label
from duebook.operators.joins import broadcast_if_small, is_small
from duebook.operators.skew import salted_join
from duebook.sources.scratch import stage
from duebook.sources.tables import Tables

# Contact outcomes in business priority order, best first.
OUTCOMES = (
    "Paid",
    "Part Payment Collected",
    "Paid on call waiver pending",
    "PTP",
    "Future PTP",
    "Customer seeking Waiver",
    "Dispute",
    "Call Back",
    "RTP",
    "Stop Calling",
    "Dialer Not Connected Calls",
    "Language Barrier",
    "Not Right Party",
    "Phone Not Picked",
    "Call Drop",
    "Home Address",
    "Mode of Tracing",
    "Reference 1",
    "Reference 2",
    "Not Contactable",
)
# The top ten outcomes mean the agent spoke with the customer; the top three mean a payment was made.
CONTACTABLE_OUTCOMES = OUTCOMES[:10]
PAYMENT_OUTCOMES = OUTCOMES[:3]
PAID = "Paid"
REFUSED = "RTP"
STOP_CALLING = "Stop Calling"

_MAX_RANKED_OUTCOMES = 1_000


@dataclass(frozen=True)
class OutcomeRanking:
    """Outcome priorities (0 is best) and the outcomes that count as contact. Labels must match exactly."""

    priorities: Mapping[str, int]
    contactable: frozenset[str]
    unranked: int = len(OUTCOMES)

    @classmethod
    def of(cls, tables: Tables) -> OutcomeRanking:
        """Load the ranking from the ``outcome_ladder`` table, or return the default if the table is missing."""
        if "outcome_ladder" not in tables:
            return DEFAULT_OUTCOME_RANKING
        rows = tables["outcome_ladder"].take(_MAX_RANKED_OUTCOMES + 1)
        if len(rows) > _MAX_RANKED_OUTCOMES:
            raise ConfigurationError(
                f"outcome_ladder has more than {_MAX_RANKED_OUTCOMES} rows"
            )
        return cls(
            {row.label: row.priority for row in rows},
            frozenset(row.label for row in rows if row.contactable),
            max([cls.unranked, *(row.priority + 1 for row in rows)]),
        )

    def priority(self, outcome: Column) -> Column:
        """Return an outcome's priority. Unknown and null outcomes rank last."""
        return map_label(outcome, self.priorities, self.unranked)

    def is_contact(self) -> Column:
        """Check whether a decoded comment's sub-disposition counts as contact. A ``PTP`` header alone does not."""
        return in_label_set(F.col("sub_disposition"), self.contactable)


DEFAULT_OUTCOME_RANKING = OutcomeRanking(
    {label: priority for priority, label in enumerate(OUTCOMES)},
    frozenset(CONTACTABLE_OUTCOMES),
)


class CommentLabels:
    """Lookup joins that resolve a comment's label IDs to text. Unmatched IDs resolve to null.

    The small label table is broadcast after a size check. The notes table (``st_comment``) grows with the
    feed, so only the few comments that need a note are joined to it, using a salted join if it is too large
    to broadcast. The salted join reads those comments twice, first to detect skewed keys; ``staged``
    materializes them so the feed is scanned for them only once. Streaming DataFrames cannot be staged.
    """

    def __init__(self, tables: Tables, staged: bool = False):
        self._tables = tables
        self._staged = staged
        self._labels = broadcast_if_small(tables["collection_labels"])

    def with_sub_disposition(self, comments: DataFrame) -> DataFrame:
        """Add ``sub_disposition``, the second-level label."""
        return self._with_label(comments, "dis_body", "disposition", "sub_disposition")

    def with_detail(self, comments: DataFrame) -> DataFrame:
        """Add ``detail``, the third-level label."""
        return self._with_label(comments, "dis_sub", "sub_disposition", "detail")

    def decode_dispositions(self, comments: DataFrame) -> DataFrame:
        """Add ``disposition`` (the header, falling back to the note status), ``sub_disposition`` and ``outcome``."""
        decoded = self._status_where_null(
            self._with_upper_levels(comments), "disposition"
        )
        return decoded.withColumn(
            "outcome", F.coalesce("sub_disposition", "disposition")
        )

    def with_outcome(self, comments: DataFrame) -> DataFrame:
        """Add only ``sub_disposition`` and ``outcome``, which needs fewer note lookups than a full decode."""
        labelled = self._with_upper_levels(comments)
        outcomes = labelled.withColumn(
            "outcome", F.coalesce("sub_disposition", "disposition")
        ).drop("disposition")
        return self._status_where_null(outcomes, "outcome")

    def _with_upper_levels(self, comments: DataFrame) -> DataFrame:
        return self.with_sub_disposition(
            self._with_label(comments, "dis_head", "header", "disposition")
        )

    def _status_where_null(self, comments: DataFrame, target_col: str) -> DataFrame:
        needs_note = F.col(target_col).isNull() & F.col("comment_id").isNotNull()
        notes = self._tables["st_comment"].select(
            F.col("id").alias("comment_id"), "status_id"
        )
        unlabelled = comments.filter(needs_note).drop(target_col)
        if is_small(notes):
            joined = unlabelled.join(F.broadcast(notes), "comment_id", "left")
        else:
            history = (
                self._tables["collection_comment_data"]
                if comments.isStreaming
                else None
            )
            unlabelled = stage(unlabelled) if self._staged else unlabelled
            joined = salted_join(
                unlabelled, notes, ["comment_id"], "left", keys_from=history
            )
        filled = self._with_label(joined, "status_id", "status", target_col).drop(
            "status_id"
        )
        return comments.filter(~needs_note).unionByName(filled)

    def _with_label(
        self, df: DataFrame, join_key: str, kind: str, target_col: str
    ) -> DataFrame:
        lookup = self._labels.filter(F.col("kind") == kind)
        return df.join(
            lookup.select(
                F.col("id").alias(join_key), F.col("label").alias(target_col)
            ),
            join_key,
            "left",
        )
