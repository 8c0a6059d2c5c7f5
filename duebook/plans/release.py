"""Reconcile a compiled master against the feeds before releasing it to agents."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.features.master import build_master_view
from duebook.features.roster import build_roster
from duebook.functions.aggregates import TOTAL_TYPE, total
from duebook.functions.keys import KEY
from duebook.operators.columns import with_optional_columns
from duebook.period import DEFAULT_AS_OF
from duebook.plans.daily_run import MASTER, DailyRun
from duebook.sources.filesystem import Location
from duebook.sources.outputs import OutputFolder
from duebook.sources.scratch import stage
from duebook.sources.tables import Source, Tables, open_tables

log = logging.getLogger(__name__)

RELEASED_TABLE = "master_released"
CHECKS_TABLE = "master_release_checks"
SUMMED_COLUMNS = (
    "sum_paid_this_month",
    "payment_count_this_month",
    "mtd_comment_count",
    "MTD_AI",
    "MTD_CI",
)


class ReleaseValidator:
    """Validates release candidates against control totals computed once, directly from the roster and feeds."""

    def __init__(self, tables: Tables, as_of: date, outputs: OutputFolder):
        self._outputs = outputs
        self._expected = stage(
            _control_totals(
                build_master_view(tables, as_of, build_roster(tables)), "feed_value"
            )
        )

    def offer(self, name: str, master: DataFrame) -> DataFrame:
        """Validate a stored master, release it if all checks pass, and return the check results.

        The results are also written to the audit table. A rejected candidate or a failed write leaves the
        previously released master unchanged.
        """
        passed = F.col("master_value") == F.col("feed_value")
        candidate = F.lit(name).alias("candidate")
        joined_totals = _control_totals(master, "master_value").join(
            self._expected, "measure"
        )
        checks = stage(joined_totals.select(candidate, "*", passed.alias("passed")))
        failed_checks = sorted(
            row.measure for row in checks.filter("NOT passed").collect()
        )
        if failed_checks:
            log.warning(
                "the master %s is not released; it differs from the feeds in %s",
                name,
                ", ".join(failed_checks),
            )
        else:
            self._outputs.write_table(RELEASED_TABLE, master)
        checks = checks.withColumn("released", F.lit(not failed_checks))
        self._outputs.write_partitions(CHECKS_TABLE, checks, "candidate")
        return checks


def release_master(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    candidate_path: str | None = None,
    candidate: str | None = None,
) -> DataFrame:
    """Reconcile a stored master against the feeds on nine control totals, and release it only if all match.

    The master is read from the Parquet table at ``candidate_path``. If omitted, the output folder's master is used,
    and is compiled first if missing. ``candidate`` identifies it in the audit table and defaults to ``master-<as_of>``.
    """
    tables = open_tables(spark, source)
    outputs = OutputFolder(spark, output_dir)
    master_location = (
        Location(spark, candidate_path) if candidate_path else outputs.location(MASTER)
    )
    if not candidate_path and not master_location.exists():
        DailyRun(tables, outputs, as_of).run()
    validator = ReleaseValidator(tables, as_of, outputs)
    return validator.offer(
        candidate or f"master-{as_of}", spark.read.parquet(master_location.pattern)
    )


def _control_totals(master: DataFrame, value_column: str) -> DataFrame:
    """Compute the control totals, one row per ``measure``. Missing master columns are treated as null."""
    string_columns = dict.fromkeys(
        (KEY, "app_login", "latest_ticket_recency_bucket"), "string"
    )
    aggregates = {
        "rows": F.count("*"),
        "ids": F.count_distinct(KEY),
        "logins": F.count_if(F.col("app_login") == "Yes"),
        "tickets": F.count("latest_ticket_recency_bucket"),
        **{name: total(name) for name in SUMMED_COLUMNS},
    }
    conformed_df = with_optional_columns(
        master, string_columns | dict.fromkeys(SUMMED_COLUMNS, "long")
    )
    totals_df = conformed_df.agg(
        *(expr.cast(TOTAL_TYPE).alias(name) for name, expr in aggregates.items())
    )
    return totals_df.unpivot([], list(aggregates), "measure", value_column)
