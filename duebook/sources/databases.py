"""Database sources: logins from the warehouse, tickets and comments from the operational database.

Tables are read over JDBC with range partitioning. Spark pushes down each job's date filter and column
projection, and performs the joins itself. The vendor's JDBC driver must be on the classpath.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, fields
from datetime import date, datetime, time
from decimal import Decimal
from itertools import groupby, pairwise
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.errors import ConfigurationError
from duebook.operators.columns import union_by_name
from duebook.period import ONE_DAY, month_end, month_start
from duebook.sources.tables import TableProvider

# The operational database has one lookup table per label kind: kind -> (table, label column).
LABEL_TABLES = {
    "status": ("collection_status", "name"),
    "header": ("collection_disposition_header", "header"),
    "disposition": ("collection_disposition", "disposition"),
    "sub_disposition": ("collection_sub_disposition", "sub_disposition"),
}

# Captures :name parameters, skipping quoted text, comments and :: casts.
_PARAMETER = re.compile(
    r"""'[^']*'|"[^"]*"|`[^`]*`|--.*|/\*[\s\S]*?\*/|::|:([A-Za-z_]\w*)"""
)


@dataclass(frozen=True)
class Database:
    """A JDBC connection. ``partitions`` is the maximum number of concurrent connections per read."""

    environment_prefix: ClassVar[str]
    protocol: ClassVar[str]

    host: str = ""
    port: int = 0
    database: str = ""
    user: str = ""
    password: str = field(default="", repr=False)
    schema: str = ""
    partitions: int = 16
    fetch_rows: int = 10_000

    def __post_init__(self) -> None:
        if not self.host:
            raise ConfigurationError(
                f"a {type(self).__name__} connection needs a host: pass one or set {self.environment_prefix}_HOST"
            )

    @classmethod
    def from_environment(cls, environment: Mapping[str, str] = os.environ) -> Database:
        """Load settings from ``<PREFIX>_<SETTING>`` variables; the database name comes from ``<PREFIX>_DB``."""
        settings = {}
        for setting in fields(cls):
            suffix = "DB" if setting.name == "database" else setting.name.upper()
            if value := environment.get(f"{cls.environment_prefix}_{suffix}"):
                settings[setting.name] = type(setting.default)(value)
        return cls(**settings)

    def options(self) -> dict[str, str]:
        """Return Spark JDBC options. The password is kept out of the URL, which appears in logs."""
        return {
            "url": f"jdbc:{self.protocol}://{self.host}:{self.port}/{self.database}",
            "user": self.user,
            "password": self.password,
            "fetchsize": str(self.fetch_rows),
            "preferTimestampNTZ": "true",
        }

    def read(
        self, spark: SparkSession, table: str, predicates: Sequence[str] = ()
    ) -> DataFrame:
        """Read a table with one partition per predicate."""
        properties = self.options()
        url = properties.pop("url")
        df = spark.read.jdbc(
            url,
            self._qualified(table),
            predicates=list(predicates) or None,
            properties=properties,
        )
        return _with_lower_case_names(df)

    def query(
        self,
        spark: SparkSession,
        sql: str,
        parameters: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Bind the ``:name`` parameters and push the entire query down to the database."""
        bound_sql = bind_parameters(sql, parameters or {}, self.literal)
        return _with_lower_case_names(
            spark.read.format("jdbc").options(**self.options(), query=bound_sql).load()
        )

    def literal(self, value: object) -> str:
        """Render a value as an injection-safe SQL literal, since Spark's JDBC source can't bind parameters."""
        match value:
            case None:
                return "NULL"
            case bool():
                return str(value).upper()
            case int() | float() | Decimal() if math.isfinite(value):
                return f"({value})"
            case str() | date():
                return self._text_literal(str(value))
        raise ConfigurationError(f"the value {value!r} can't be passed to a database")

    def read_by_time(
        self,
        spark: SparkSession,
        table: str,
        start: date,
        end: date | None,
        whole: bool,
    ) -> DataFrame:
        """Read a feed in ``create_date`` ranges with similar row counts, so no single customer can cause skew.

        Dates from ``start`` through the optional ``end`` are spread across all partitions. With ``whole``, so is the
        rest of the table, keeping a job balanced whether it reads that period or all history. No rows are filtered.
        """
        end_exclusive = end + ONE_DAY if end else date.max
        where_clause = (
            ""
            if whole
            else "WHERE create_date >= :first" + " AND create_date < :after" * bool(end)
        )
        day = "CAST(create_date AS DATE)"
        sql = f"SELECT {day} AS on_day, COUNT(*) AS held FROM {self._qualified(table)} {where_clause} GROUP BY {day}"
        daily_counts = (
            self.query(
                spark,
                sql,
                {"first": _midnight(start), "after": _midnight(end_exclusive)},
            )
            .dropna()
            .collect()
        )
        periods = groupby(
            sorted(daily_counts),
            lambda row: (row.on_day >= start) + (row.on_day >= end_exclusive),
        )
        bounds = [
            bound
            for _, period in periods
            for bound in compute_partition_bounds(list(period), self.partitions)
        ]
        return self.read(
            spark,
            table,
            build_partition_predicates(
                "create_date", list(map(self.literal, bounds)), self.partitions
            ),
        )

    def read_by_id(
        self, spark: SparkSession, table: str, column: str, condition: str = "1 = 1"
    ) -> DataFrame:
        """Read the rows matching ``condition``, partitioned into equal-width ranges of an integer column."""
        sql = f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {self._qualified(table)} WHERE {condition}"
        low, high = (int(value or 0) for value in self.query(spark, sql).first())
        bounds = sorted(
            {
                low + (high - low) * index // self.partitions
                for index in range(1, self.partitions)
            }
        )
        predicates = build_partition_predicates(
            column, list(map(str, bounds)), self.partitions
        )
        return self.read(
            spark, table, [f"({predicate}) AND {condition}" for predicate in predicates]
        )

    def read_notes(self, spark: SparkSession, start: date, end: date) -> DataFrame:
        """Read the notes for comments in an inclusive date range, filtering in the database to fetch only those."""
        subquery = (
            f"SELECT comment_id FROM {self._qualified('collection_comment_data')}"
        )
        parameters = {"first": _midnight(start), "after": _midnight(end + ONE_DAY)}
        condition = bind_parameters(
            f"id IN ({subquery} WHERE create_date >= :first AND create_date < :after)",
            parameters,
            self.literal,
        )
        return self.read_by_id(spark, "st_comment", "id", condition)

    def _text_literal(self, text: str) -> str:
        return "'" + text.replace("'", "''") + "'"

    def _qualified(self, table: str) -> str:
        return f"{self.schema}.{table}" if self.schema else table


@dataclass(frozen=True)
class Redshift(Database):
    """Connection to the Redshift warehouse over the PostgreSQL protocol."""

    environment_prefix = "REDSHIFT"
    protocol = "postgresql"

    port: int = 5439
    sslmode: str = "require"

    def options(self) -> dict[str, str]:
        return {**super().options(), "sslmode": self.sslmode}

    def _text_literal(self, text: str) -> str:
        # Backslash escaping depends on the server, so use CHR(92) instead of a quoted backslash.
        return (
            "("
            + " || CHR(92) || ".join(map(super()._text_literal, text.split("\\")))
            + ")"
        )


@dataclass(frozen=True)
class MySQL(Database):
    """Connection to the operational MySQL database."""

    environment_prefix = "MYSQL"
    protocol = "mysql"

    port: int = 3306

    def options(self) -> dict[str, str]:
        # Without cursor fetching, MySQL ignores the fetch size and returns an entire partition at once.
        return {
            **super().options(),
            "useCursorFetch": "true",
            "zeroDateTimeBehavior": "CONVERT_TO_NULL",
        }

    def _text_literal(self, text: str) -> str:
        return (
            f"_utf8mb4 X'{text.encode().hex()}'"
            if "\\" in text
            else super()._text_literal(text)
        )


def bind_parameters(
    sql: str, parameters: Mapping[str, object], to_literal: Callable[[object], str]
) -> str:
    """Substitute named parameters in a single pass, so inserted values are never scanned for placeholders."""
    require_parameters(sql, parameters)
    return _PARAMETER.sub(
        lambda match: to_literal(parameters[match[1]]) if match[1] else match[0], sql
    )


def require_parameters(sql: str, parameters: Mapping[str, object]) -> None:
    """Raise ``ConfigurationError`` listing any query parameters that have no value."""
    if missing := sorted(set(_PARAMETER.findall(sql)) - {"", *parameters}):
        raise ConfigurationError(f"the query needs a value for {', '.join(missing)}")


def compute_partition_bounds(
    daily_counts: Sequence[tuple[date, int]], num_partitions: int
) -> list[datetime]:
    """Return upper bounds that divide the rows into ``num_partitions`` ranges with equal row counts.

    ``daily_counts`` must be sorted by date. Rows are assumed to be uniformly distributed within each day.
    """
    total_rows = sum(count for _, count in daily_counts)
    cumulative_rows = 0
    bounds = []
    for day, count in daily_counts:
        while (scaled_target := total_rows * (len(bounds) + 1)) <= (
            cumulative_rows + count
        ) * num_partitions:
            bounds.append(
                (
                    _midnight(day)
                    + ONE_DAY
                    * (scaled_target / num_partitions - cumulative_rows)
                    / count
                ).replace(microsecond=0)
            )
        cumulative_rows += count
    return bounds


def build_partition_predicates(
    column: str, bounds: Sequence[str], num_partitions: int
) -> list[str]:
    """Build one predicate per partition, assigning the ranges between ascending ``bounds`` round-robin.

    The outer ranges are unbounded and the first includes nulls, so every row is read exactly once.
    """
    if not bounds:
        return ["1 = 1"]
    inner_ranges = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    ]
    ranges = [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner_ranges,
        f"{column} >= {bounds[-1]}",
    ]
    return [
        " OR ".join(ranges[index::num_partitions])
        for index in range(min(num_partitions, len(ranges)))
    ]


def warehouse_tables(
    spark: SparkSession, warehouse: Database, since: date, whole: bool = True
) -> dict[str, TableProvider]:
    """Return the login job's table providers for :class:`~duebook.sources.tables.Tables`. Each connects lazily.

    Set ``whole=False`` for a job that reads no logins before ``since``.
    """
    return {
        "device_login_logs": lambda: warehouse.read_by_time(
            spark, "device_login_logs", since, None, whole
        ),
        "collection_view": lambda: warehouse.read_by_id(
            spark, "collection_view", "customer_id"
        ),
    }


def operational_tables(
    spark: SparkSession,
    database: Database,
    as_of: date,
    tickets_since: date,
    whole: bool = True,
) -> dict[str, TableProvider]:
    """Return table providers for the ticket and comment jobs, with the four label tables unioned into one.

    Set ``whole=False`` for a job that reads only the comments in ``as_of``'s month, so only their notes are fetched.
    """

    def read_labels() -> DataFrame:
        return union_by_name(
            database.read(spark, table).select(
                "id", F.lit(kind).alias("kind"), F.col(column).alias("label")
            )
            for kind, (table, column) in LABEL_TABLES.items()
        )

    def read_notes() -> DataFrame:
        return (
            database.read_by_id(spark, "st_comment", "id")
            if whole
            else database.read_notes(spark, *month_range)
        )

    month_range = month_start(as_of), month_end(as_of)
    return {
        "ts_tickets": lambda: database.read_by_time(
            spark, "ts_tickets", tickets_since, None, whole
        ),
        "collection_comment_data": lambda: database.read_by_time(
            spark, "collection_comment_data", *month_range, whole
        ),
        "st_comment": read_notes,
        "st_customer_detail": lambda: database.read_by_id(
            spark, "st_customer_detail", "id"
        ),
        "collection_labels": read_labels,
    }


def _midnight(day: date) -> datetime:
    return datetime.combine(day, time())


def _with_lower_case_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))
