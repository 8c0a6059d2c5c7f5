"""Map the headers of input files to canonical columns.

Headers drift in case, spelling, order and presence. Each export type has its own matching rule,
written as a Spark expression over a file's array of headers, so that a single query plan can read
any number of files with any number of layouts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.errors import MissingKeyError
from duebook.functions.keys import KEY

# Aliases for an allocation sheet's ID header in priority order: exact matches, then case-insensitive ones.
ALLOCATION_ID_HEADERS = (
    "customer_id",
    "customerID",
    "CustomerID",
    "Customer_ID",
    "Customer Id",
    "Customer Id ",
    "Customer Ids",
)
ALLOCATION_ID_HEADERS_ANY_CASE = ("customer_id", "customerid", "customer id")

# The payment export's columns: (column, expected header, substring that a drifted header must contain).
PAYMENT_HEADERS = (
    ("customer_id", "customer_id", "customer_id"),
    ("amt_payment", "amt_payment", "amt_payment"),
    ("create_date", "DATE(op.create_date)", "create_date"),
    ("transaction_id", "transaction_id", "transaction_id"),
    ("mode", "mode", "mode"),
    ("month_name", "MONTHNAME(create_date)", "monthname(create_date"),
    ("year_number", "YEAR(create_date)", "year(create_date"),
    ("presentation_status", "presentation_status", "presentation_status"),
    ("bounce_reason", "bounce_reason", "bounce_reason"),
    ("payment_channel", "payment_channel", "payment_channel"),
    ("payment_from_customer", "payment_from_customer", "payment_from_customer"),
    ("received_date", "DATE(op.received_date)", "received_date"),
    ("remarks", "remarks", "remarks"),
)

# The dialer export's columns and their expected headers.
CALL_HEADERS = {
    "customer_id": "CustomerID",
    "mobile_number": "mobileNumber",
    "campaign_name": "campaignName",
    "lead_name": "leadName",
    "attempt_num": "attemptNum",
    "start_date": "startDate",
    "answer_date": "answerDate",
    "end_date": "endDate",
    "call_duration": "callDuration",
    "bill_seconds": "billSeconds",
    "credits_used": "creditsUsed",
    "disposition": "disposition",
    "hangup_cause": "hangupCause",
    "hangup_code": "hangupCode",
    "clid": "clid",
    "dtmf_time": "dtmfTime",
    "voice_file_name": "voiceFileName",
    "circle": "circle",
    "operator": "operator",
    "digits_pressed": "digitsPressed",
    "circuit_id": "circuitId",
    "slave_id": "slaveId",
}


def distinct_headers(headers: Column) -> Column:
    """Drop null and duplicate headers, preserving order."""
    return F.array_distinct(F.array_compact(headers))


def first_position(headers: Column, header: Column) -> Column:
    """Return the 1-based position of a header's first occurrence. Later duplicates are ignored."""
    return F.array_position(headers, header).cast("int")


@dataclass(frozen=True)
class Layout:
    """The columns of an export type, ID first, and the rule that matches them to headers.

    ``rule`` maps an array of distinct headers to an array with each column's header, or null. Any header
    that can match a column contains one of that column's ``spellings``, ignoring case and spaces.
    """

    name: str
    columns: tuple[str, ...]
    rule: Callable[[Column], Column]
    spellings: tuple[tuple[str, ...], ...]

    def hints(self, columns: Iterable[str]) -> list[str]:
        """Return the header aliases of the given columns."""
        return [
            alias
            for name in columns
            for alias in self.spellings[self.columns.index(name)]
        ]

    def claims(self, headers: Column) -> Column:
        """Return the header matched to each column, or null where there is no match."""
        return _evaluate_once(distinct_headers(headers), self.rule)

    def positions(self, headers: Column) -> Column:
        """Return the 1-based position of each column's matched header."""
        return F.transform(
            self.claims(headers), lambda header: first_position(headers, header)
        )

    def has_key(self, headers: Column) -> Column:
        """Return whether a header matches the ID column, which identifies a file as this export type."""
        return F.get(self.claims(headers), 0).isNotNull()

    def conform(self, df: DataFrame) -> DataFrame:
        """Rename a DataFrame's matched columns to their canonical names; other columns pass through."""
        headers = df.columns
        (positions,) = (
            df.sparkSession.range(1).select(self.positions(F.lit(headers))).first()
        )
        renamed = {
            position - 1: name
            for name, position in zip(self.columns, positions)
            if position
        }
        if KEY not in renamed.values():
            raise MissingKeyError(
                f"the {self.name} table has no id column; its columns are {headers}"
            )
        passthrough = {
            index: name
            for index, name in enumerate(headers)
            if name.lower() not in renamed.values()
        }
        # Select columns by position, since headers may contain dots or differ only in case.
        indexed_df = df.toDF(*(f"_{index}" for index in range(len(headers))))
        return indexed_df.select(
            *(
                F.col(f"_{i}").alias(name)
                for i, name in sorted((passthrough | renamed).items())
            )
        )


def id_layout(
    name: str, aliases: Sequence[str], case_insensitive_aliases: Sequence[str]
) -> Layout:
    """Build an ID-only layout that uses the first exact alias found, falling back to the case-insensitive ones."""

    def match_headers(headers: Column) -> Column:
        exact_matches = F.array_intersect(_string_array(aliases), headers)
        fallback_matches = _match_rightmost_ignore_case(
            headers, case_insensitive_aliases
        )
        return F.array(
            F.get(F.array_compact(F.concat(exact_matches, fallback_matches)), 0)
        )

    return Layout(name, (KEY,), match_headers, ((*aliases, *case_insensitive_aliases),))


def case_insensitive_layout(name: str, expected_headers: Mapping[str, str]) -> Layout:
    """Build a layout that matches expected headers exactly, falling back to the rightmost case-insensitive match."""

    def match_headers(headers: Column) -> Column:
        def prefer_exact(expected: Column, fallback: Column) -> Column:
            return F.when(F.array_contains(headers, expected), expected).otherwise(
                fallback
            )

        header_names = list(expected_headers.values())
        return F.zip_with(
            _string_array(header_names),
            _match_rightmost_ignore_case(headers, header_names),
            prefer_exact,
        )

    return Layout(
        name,
        tuple(expected_headers),
        match_headers,
        tuple(zip(expected_headers.values())),
    )


def substring_layout(name: str, column_specs: Sequence[tuple[str, str, str]]) -> Layout:
    """Build a layout that matches all expected headers case-insensitively, then falls back to substring matching.

    Each unmatched column, in order, gets the leftmost unused header containing its substring, ignoring case and spaces.
    """
    columns, expected_headers, substrings = zip(*column_specs)

    def match_headers(headers: Column) -> Column:
        exact_matches = _match_rightmost_ignore_case(headers, expected_headers)
        return _evaluate_once(
            exact_matches,
            lambda matches: _fill_substring_matches(headers, matches, substrings),
        )

    return Layout(
        name, columns, match_headers, tuple(zip(expected_headers, substrings))
    )


def _string_array(values: Iterable[str]) -> Column:
    return F.lit(list(values)).cast("array<string>")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Captured in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), func)[0]


def _match_rightmost_ignore_case(headers: Column, wanted: Sequence[str]) -> Column:
    """Return the rightmost case-insensitive header match for each name in ``wanted``, or null."""

    def match_all(reversed_lowercase: Column) -> Column:
        def find_match(name: Column) -> Column:
            position = first_position(reversed_lowercase, name)
            return F.when(position > 0, F.element_at(headers, -position))

        return F.transform(_string_array(name.lower() for name in wanted), find_match)

    return _evaluate_once(
        F.transform(F.reverse(headers), lambda header: F.lower(header)), match_all
    )


def _fill_substring_matches(
    headers: Column, exact_matches: Column, substrings: Sequence[str]
) -> Column:
    """Fill the nulls in ``exact_matches`` with substring matches, in column order."""

    def append_match(acc: Column, substring: Column) -> Column:
        candidates = F.filter(
            headers,
            lambda header: F.replace(F.lower(header), F.lit(" ")).contains(substring),
        )
        first_unused = F.get(
            F.array_except(candidates, F.concat(exact_matches, acc)), 0
        )
        return F.array_append(
            acc, F.coalesce(F.get(exact_matches, F.size(acc)), first_unused)
        )

    return F.aggregate(_string_array(substrings), _string_array([]), append_match)


ALLOCATION = id_layout(
    "allocation", ALLOCATION_ID_HEADERS, ALLOCATION_ID_HEADERS_ANY_CASE
)
PAYMENTS = substring_layout("payments", PAYMENT_HEADERS)
CALLS = case_insensitive_layout("calls", CALL_HEADERS)
