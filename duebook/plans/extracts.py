"""Row-level extracts of the database feeds, read directly from the databases or from stored copies."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.errors import ConfigurationError
from duebook.features.outcomes import CommentLabels
from duebook.features.tickets import TICKETS_SINCE
from duebook.functions.dates import in_calendar_month
from duebook.functions.keys import KEY
from duebook.operators.joins import restrict_to_members
from duebook.period import DEFAULT_AS_OF, ONE_DAY, month_end, month_start
from duebook.sources.databases import (
    Database,
    MySQL,
    Redshift,
    operational_tables,
    require_parameters,
    warehouse_tables,
)
from duebook.sources.tables import Source, open_tables

LOGINS_AFTER_CUTOFF = """
    SELECT customer_id, create_date, source, app_type
    FROM {logins}
    WHERE create_date >= date_add(:cutoff_date, 1)
"""

TICKET_DAYS_AFTER_START = """
    SELECT user_id, source, to_date(create_date) AS create_date
    FROM {tickets}
    WHERE create_date >= date_add(:since, 1)
"""

NOTES_IN_PERIOD = """
    SELECT note.id AS comment_id, note.status_id, state.label AS status, counted.comment_count
    FROM (
        SELECT comment_id, COUNT(*) AS comment_count
        FROM collection_comment_data
        WHERE create_date >= :from_day AND create_date < :until_day
        GROUP BY comment_id
    ) counted
    JOIN st_comment note ON note.id = counted.comment_id
    LEFT JOIN collection_labels state ON state.kind = 'status' AND state.id = note.status_id
"""

_CONNECTIONS = {"warehouse": Redshift, "database": MySQL}


def database_query_extract(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    query: str = NOTES_IN_PERIOD,
    parameters: Mapping[str, object] | None = None,
    connection: str | Database | None = None,
) -> DataFrame:
    """Run a parameterised SQL query. The default query returns the notes referenced by a month's comments.

    Each ``:name`` in ``query`` is bound to a value from ``parameters``, which is never interpreted as SQL. If
    ``parameters`` is omitted, ``from_day`` and ``until_day`` are the first days of ``as_of``'s month and the next.

    If ``connection`` is set, the whole query is pushed down to the database and only the result is transferred.
    Pass ``warehouse`` or ``database`` to use a connection configured in the environment. Without a connection,
    Spark runs the query against the tables it references in ``source``.
    """
    if parameters is None:
        parameters = {
            "from_day": month_start(as_of),
            "until_day": month_end(as_of) + ONE_DAY,
        }
    require_parameters(query, parameters)
    if isinstance(connection, str):
        if connection not in _CONNECTIONS:
            raise ConfigurationError(
                f"there is no connection {connection}; the connections are {list(_CONNECTIONS)}"
            )
        connection = _CONNECTIONS[connection].from_environment()
    if connection is not None:
        return connection.query(spark, query, parameters)

    tables = open_tables(spark, source)
    query_tables = {
        name: tables[name]
        for name in sorted(set(re.findall(r"\w+", query.lower())))
        if name in tables
    }
    if not query_tables:
        return spark.sql(query, dict(parameters))
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in query_tables)
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {ctes} ({escaped_query}\n)", dict(parameters), **query_tables
    )


def warehouse_login_extract(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    cutoff_date: date | None = None,
    warehouse: Database | None = None,
) -> DataFrame:
    """Extract logins dated after ``cutoff_date`` (default: the first of the month) for customers in collections.

    If ``warehouse`` is set, both tables are read from it instead of ``source``.
    """
    tables = open_tables(spark, source)
    cutoff_date = cutoff_date or month_start(as_of)
    if warehouse is not None:
        tables = tables.replacing(
            **warehouse_tables(spark, warehouse, cutoff_date + ONE_DAY, whole=False)
        )
    logins = spark.sql(
        LOGINS_AFTER_CUTOFF,
        {"cutoff_date": cutoff_date},
        logins=tables["device_login_logs"],
    )
    return restrict_to_members(logins, tables["collection_view"])


def database_ticket_extract(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    since: date = TICKETS_SINCE,
    database: Database | None = None,
) -> DataFrame:
    """Extract support tickets dated after ``since``, with timestamps truncated to dates.

    If ``database`` is set, tickets are read from it instead of ``source``.
    """
    tables = open_tables(spark, source)
    if database is not None:
        tables = tables.replacing(
            **operational_tables(spark, database, as_of, since, whole=False)
        )
    return spark.sql(
        TICKET_DAYS_AFTER_START, {"since": since}, tickets=tables["ts_tickets"]
    )


def decoded_comments(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the month's agent comments with all three label levels decoded to text, newest first."""
    tables = open_tables(spark, source)
    labels = CommentLabels(tables)
    comments = tables["collection_comment_data"].filter(
        in_calendar_month(F.col("create_date"), as_of)
    )
    decoded_df = labels.with_detail(labels.decode_dispositions(comments)).select(
        KEY,
        F.col("disposition").alias("collection_disposition"),
        F.col("sub_disposition").alias("collection_sub_disposition"),
        F.col("detail").alias("collection_sub_disposition2"),
        "callback_date",
        "ptp_date",
        F.col("create_date").alias("comment_date"),
    )
    # Break ties by input partition id so a bulk import sharing one timestamp can still be split across partitions.
    return decoded_df.orderBy(F.desc("comment_date"), F.spark_partition_id())
