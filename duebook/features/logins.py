"""Monthly app login features for customers in collections."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.features.roster import get_distinct_keys
from duebook.functions.dates import after_date
from duebook.functions.keys import KEY
from duebook.functions.labels import flag_label
from duebook.operators.columns import require_columns
from duebook.operators.joins import align_to_roster, filter_to_customers
from duebook.period import month_start
from duebook.sources.feeds import dated_events


def filter_month_logins(logins: DataFrame, as_of: date) -> DataFrame:
    """Return logins from the 2nd of ``as_of``'s month onward. The 1st is excluded and there is no upper bound."""
    return dated_events(logins, "the login feed").filter(
        after_date(F.col("create_date"), month_start(as_of))
    )


def filter_in_collections(summary: DataFrame, collection_view: DataFrame) -> DataFrame:
    """Filter to customers currently in collections. Apply this after aggregation, not to the raw feed."""
    require_columns(collection_view, "the collection view")
    return filter_to_customers(summary, get_distinct_keys(collection_view))


def get_latest_logins(logins: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's latest login from :func:`filter_month_logins`."""
    return (
        filter_month_logins(logins, as_of)
        .groupBy(KEY)
        .agg(F.max("create_date").alias("latest_login_date"))
    )


def build_login_features(
    logins: DataFrame,
    collection_view: DataFrame,
    as_of: date,
    roster: DataFrame | None = None,
) -> DataFrame:
    """Build ``app_login`` (Yes or No) and ``latest_login_date``. Only customers in collections can be Yes."""
    latest_logins = align_to_roster(
        filter_in_collections(get_latest_logins(logins, as_of), collection_view), roster
    )
    login_flag = flag_label(F.col("latest_login_date").isNotNull())
    return latest_logins.select(KEY, login_flag.alias("app_login"), "latest_login_date")
