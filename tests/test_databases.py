"""Tests for JDBC reads, using the in-memory Derby database bundled with Spark. Derby runs in the test JVM."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

from duebook.errors import ConfigurationError
from duebook.features.tickets import TICKETS_SINCE
from duebook.period import DEFAULT_AS_OF
from duebook.plain_sql import load_statement
from duebook.plans import daily, extracts
from duebook.sources.databases import (
    LABEL_TABLES,
    Database,
    MySQL,
    Redshift,
    bind_parameters,
    compute_partition_bounds,
    operational_tables,
    build_partition_predicates,
    warehouse_tables,
)
from duebook.sources.tables import Tables
from tests.tables import assert_equals_sql, to_multiset

DATABASE_TABLES = (
    "device_login_logs",
    "collection_view",
    "ts_tickets",
    "collection_comment_data",
    "st_comment",
)


@dataclass(frozen=True)
class InMemoryDatabase(Database):
    def options(self):
        return {
            **super().options(),
            "url": f"jdbc:derby:memory:{self.database};create=true",
        }

    def literal(self, value):
        # Derby can only compare a timestamp with another timestamp, so convert dates first.
        return super().literal(
            datetime.combine(value, time()) if type(value) is date else value
        )

    protocol = "derby"


@pytest.fixture(scope="module")
def database(spark, awkward_dir, tmp_path_factory):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "derby.log")
    )
    # Dummy credentials for testing.
    connection = InMemoryDatabase(
        host="in-memory",
        database="feeds",
        user="tester",
        password="made-up",
        partitions=5,
    )
    source_tables = Tables(spark, awkward_dir)
    tables = {
        name: source_tables[name] for name in (*DATABASE_TABLES, "collection_labels")
    }
    for kind, (name, column) in LABEL_TABLES.items():
        labels_df = source_tables["collection_labels"].filter(F.col("kind") == kind)
        tables[name] = labels_df.select("id", F.col("label").alias(column))
    for name, df in tables.items():
        uppercase_df = df.toDF(*(column.upper() for column in df.columns))
        type_options = (
            {"createTableColumnTypes": "KIND VARCHAR(20)"}
            if name == "collection_labels"
            else {}
        )
        uppercase_df.write.format("jdbc").options(
            **connection.options(), **type_options, dbtable=name
        ).save()
    return connection


def test_connections_use_vendor_defaults():
    # Dummy hosts and password for testing.
    warehouse = Redshift("dw.example", database="loans", password="made-up")
    assert warehouse.options()["url"] == "jdbc:postgresql://dw.example:5439/loans"
    assert warehouse.options()["sslmode"] == "require"
    assert "made-up" not in repr(warehouse)
    assert (
        MySQL("db.example", database="loans").options()["url"]
        == "jdbc:mysql://db.example:3306/loans"
    )
    environment = {
        "MYSQL_HOST": "db.example",
        "MYSQL_PORT": "3307",
        "MYSQL_DB": "loans",
        "REDSHIFT_USER": "other",
    }
    assert MySQL.from_environment(environment) == MySQL("db.example", 3307, "loans")


@pytest.mark.parametrize("kind", [Redshift, MySQL])
def test_connection_requires_host(kind):
    with pytest.raises(ConfigurationError, match=f"{kind.environment_prefix}_HOST"):
        kind.from_environment({})


def test_partitioned_reads_do_not_drop_or_duplicate_rows(spark, database, awkward_dir):
    expected = to_multiset(Tables(spark, awkward_dir)["ts_tickets"])
    by_time_df = database.read_by_time(
        spark, "ts_tickets", date(2025, 9, 1), date(2025, 9, 10), whole=True
    )
    by_id_df = database.read_by_id(spark, "ts_tickets", "user_id")
    assert by_time_df.rdd.getNumPartitions() == by_id_df.rdd.getNumPartitions() == 5
    assert to_multiset(by_time_df) == to_multiset(by_id_df) == expected


def test_extracts_push_down_cutoff_predicate(spark, database, awkward_dir):
    logins_df = extracts.warehouse_login_extract(
        spark, Tables(spark), warehouse=database
    )
    tickets_df = extracts.database_ticket_extract(
        spark, Tables(spark), database=database
    )
    for extract_df, name in [
        (logins_df, "warehouse_login_extract"),
        (tickets_df, "database_ticket_extract"),
    ]:
        assert (
            "GreaterThanOrEqual(CREATE_DATE"
            in extract_df._jdf.queryExecution().executedPlan().toString()
        )
        assert_equals_sql(extract_df, awkward_dir, load_statement(name))


def test_empty_extract_preserves_schema(spark, database, awkward_dir):
    empty_df = extracts.warehouse_login_extract(
        spark, Tables(spark), warehouse=database, cutoff_date=date(2030, 1, 1)
    )
    assert empty_df.count() == 0
    assert empty_df.dtypes == Tables(spark, awkward_dir)["device_login_logs"].dtypes


def test_jdbc_customer_master_matches_sql_and_reads_only_current_month_comments(
    spark, database, awkward_dir
):
    jdbc_tables = warehouse_tables(spark, database, date(2025, 9, 1), whole=False)
    jdbc_tables |= operational_tables(
        spark, database, DEFAULT_AS_OF, TICKETS_SINCE, whole=False
    )
    master_df = daily.customer_master(spark, Tables(spark, awkward_dir, **jdbc_tables))
    assert_equals_sql(master_df, awkward_dir, load_statement("customer_master"))
    expected_comments_df = extracts.database_query_extract(spark, awkward_dir).select(
        "comment_id", "status_id"
    )
    assert to_multiset(jdbc_tables["st_comment"]()) == to_multiset(expected_comments_df)


def test_partitions_are_balanced_for_full_history_and_single_month():
    def count_rows_per_partition(condition):
        return [
            conn.sql(
                f"SELECT count(*) FROM feed WHERE ({predicate}) AND {condition}"
            ).fetchall()[0][0]
            for predicate in predicates
        ]

    daily_counts = [
        (date(1970, 1, 1), 1),
        *(
            (date(2024, 1, 1) + timedelta(offset), 1 + offset // 10)
            for offset in range(639)
        ),
    ]
    conn = duckdb.connect()
    timestamps_sql = (
        "SELECT day + INTERVAL (86400 * unnest(range(rows)) // rows) SECOND AS t"
    )
    conn.execute(
        f"CREATE TABLE feed AS {timestamps_sql} FROM (SELECT unnest(?) AS day, unnest(?) AS rows)",
        list(zip(*daily_counts)),
    )
    predicates = build_partition_predicates(
        "t",
        [
            f"'{bound}'"
            for histogram in (daily_counts[:-30], daily_counts[-30:])
            for bound in compute_partition_bounds(histogram, 8)
        ],
        8,
    )
    assert len(predicates) == 8 and sum(count_rows_per_partition("true")) == sum(
        count for _, count in daily_counts
    )
    for counts in map(count_rows_per_partition, ["true", "t >= '2025-09-01'"]):
        assert max(counts) - min(counts) <= 4


def test_pushed_down_query_matches_query_on_stored_tables(spark, database, awkward_dir):
    comments_df = extracts.database_query_extract(
        spark, Tables(spark), connection=database
    )
    assert "Join" not in comments_df._jdf.queryExecution().executedPlan().toString()
    assert_equals_sql(
        comments_df, awkward_dir, load_statement("database_query_extract")
    )
    empty_df = extracts.database_query_extract(
        spark, Tables(spark), connection=database, as_of=date(2030, 1, 1)
    )
    assert empty_df.count() == 0 and empty_df.dtypes == comments_df.dtypes


@pytest.mark.parametrize("connected", [True, False])
def test_parameter_binding_prevents_sql_injection(
    spark, database, awkward_dir, connected
):
    def count_labels(**parameters):
        query = "SELECT id FROM collection_labels /* :no */ WHERE kind = :kind AND kind <> '{:none}'"
        options = {
            "query": query,
            "parameters": parameters,
            "connection": database if connected else None,
        }
        return extracts.database_query_extract(spark, awkward_dir, **options).count()

    # Synthetic SQL injection payloads for testing.
    assert (
        count_labels(kind="status")
        > 0
        == count_labels(kind="x' OR '1' = '1")
        == count_labels(kind=":kind\\")
    )
    with pytest.raises(ConfigurationError, match="needs a value for kind$"):
        count_labels()


def test_backslashes_are_encoded_in_sql_literals():
    parameters = {"v": "a\\'"}
    assert (
        bind_parameters(":v::text", parameters, Redshift("dw.example").literal)
        == "('a' || CHR(92) || '''')::text"
    )
    assert (
        bind_parameters(":v", parameters, MySQL("db.example").literal)
        == "_utf8mb4 X'615c27'"
    )
