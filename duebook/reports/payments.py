"""Payment reports: net collections, payment timing, channel attribution and promise-to-pay outcomes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.features.outcomes import PAYMENT_OUTCOMES, CommentLabels
from duebook.features.payments import has_transaction_id, is_current_payment
from duebook.features.promises import build_promise_events, with_first_payment
from duebook.features.roster import build_roster
from duebook.functions.aggregates import TOTAL_TYPE, latest_row, money_total, total
from duebook.functions.dates import (
    between_days,
    calendar_months_apart,
    in_calendar_month,
    month_days,
    truncate_to_month,
    recency_bucket,
    through_date,
)
from duebook.functions.keys import KEY
from duebook.functions.labels import has_status
from duebook.operators.columns import drop_null_keys, drop_nulls, union_by_name
from duebook.operators.joins import align_to_roster, filter_to_customers
from duebook.operators.sequences import day_window
from duebook.operators.skew import salted_join
from duebook.period import DEFAULT_AS_OF, ONE_DAY, month_end, month_start
from duebook.sources import feeds
from duebook.sources.tables import Source, open_tables

ATTRIBUTION_DAYS = 7
CLAIM_DAYS = 3


def net_collections(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Split each customer's reported month-to-date amount into superseded, bounced, pending and net.

    A row is superseded when a later row, for any customer or month, has the same transaction id. The
    latest row per transaction is found by aggregation and joined back on its unique ``row_id``, so a
    heavily reused transaction id does not cause data skew.
    """
    payments = feeds.payments(open_tables(spark, source))
    latest_rows = (
        payments.filter(has_transaction_id())
        .groupBy("transaction_id")
        .agg(latest_row(F.col("loaded_at"), F.col("row_id")).alias("line"))
        .select("line.row_id", F.lit(True).alias("is_newest"))
    )
    status = F.col("presentation_status")
    category = (
        F.when(has_transaction_id() & F.col("is_newest").isNull(), "superseded")
        .when(has_status(status, "BOUNCED"), "bounced")
        .when(has_status(status, "PENDING"), "pending")
        .otherwise("net")
    )
    category_totals = (
        money_total(F.when(F.col("fate") == name, F.col("amt_payment"))).alias(
            f"{name}_amount"
        )
        for name in ("superseded", "bounced", "pending", "net")
    )
    return (
        drop_null_keys(payments)
        .filter(is_current_payment(as_of))
        .join(latest_rows, "row_id", "left")
        .withColumn("fate", category)
        .groupBy(KEY)
        .agg(money_total("amt_payment").alias("reported_amount"), *category_totals)
    )


def monthly_payment_history(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate payments by customer and month, with a running total and months since the previous payment."""
    monthly_totals = (
        drop_null_keys(feeds.payments(open_tables(spark, source)), "day")
        .groupBy(KEY, truncate_to_month(F.col("day")).alias("payment_month"))
        .agg(F.count("*").alias("payment_count"), F.sum("amt_payment").alias("amount"))
    )
    customer_window = Window.partitionBy(KEY).orderBy("payment_month")
    previous_month = F.col("previous_month")
    gap_months = F.when(
        previous_month.isNotNull(),
        calendar_months_apart(previous_month, F.col("payment_month")),
    )
    return monthly_totals.withColumns(
        {
            "running_amount": F.sum("amount").over(customer_window).cast(TOTAL_TYPE),
            "previous_month": F.lag("payment_month").over(customer_window),
        }
    ).select(
        *monthly_totals.columns,
        "running_amount",
        gap_months.alias("months_since_previous"),
    )


def bounce_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the bounce rate, bounced amount and most common bounce reason per month and payment mode."""
    is_bounced = has_status(F.col("presentation_status"), "BOUNCED")
    by_reason = (
        drop_nulls(feeds.payments(open_tables(spark, source)), "day")
        .groupBy(
            truncate_to_month(F.col("day")).alias("payment_month"),
            F.coalesce(F.lower("mode"), F.lit("unknown")).alias("payment_mode"),
            F.when(is_bounced, F.col("bounce_reason")).alias("reason"),
        )
        .agg(
            F.count("*").alias("lines"),
            F.count_if(is_bounced).alias("bounces"),
            F.sum(F.when(is_bounced, F.col("amt_payment"))).alias("amount"),
        )
    )
    ranked_reason = F.when(
        F.col("reason").isNotNull(), F.struct(-F.col("bounces"), "reason")
    )
    return by_reason.groupBy("payment_month", "payment_mode").agg(
        F.sum("lines").alias("payment_count"),
        F.sum("bounces").alias("bounced_count"),
        (F.sum("bounces") / F.sum("lines")).alias("bounce_rate"),
        money_total("amount").alias("bounced_amount"),
        F.min(ranked_reason)["reason"].alias("top_reason"),
    )


def recovery_curve(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute daily and cumulative collections and new payers among roster customers for each day of the month."""
    tables = open_tables(spark, source)
    roster = build_roster(tables)
    payments = drop_null_keys(feeds.payments(tables)).filter(
        in_calendar_month(F.col("day"), as_of)
    )
    daily = filter_to_customers(
        payments.groupBy(KEY, "day").agg(F.sum("amt_payment").alias("amount")), roster
    ).withColumn("is_first", F.col("day") == F.min("day").over(Window.partitionBy(KEY)))
    date_spine = roster.agg(F.count("*").alias("roster_size")).withColumn(
        "day", F.explode(month_days(F.lit(as_of)))
    )
    daily_totals = (
        union_by_name([daily, date_spine])
        .groupBy(F.col("day").alias("payment_day"))
        .agg(
            money_total("amount").alias("amount"),
            F.count_if("is_first").alias("new_payers"),
            total("roster_size").alias("roster_size"),
        )
    )
    cumulative_window = Window.partitionBy(
        truncate_to_month(F.col("payment_day"))
    ).orderBy("payment_day")
    cumulative_payers = F.sum("new_payers").over(cumulative_window)
    return daily_totals.select(
        "payment_day",
        "amount",
        "new_payers",
        F.sum("amount")
        .over(cumulative_window)
        .cast(TOTAL_TYPE)
        .alias("cumulative_amount"),
        cumulative_payers.alias("cumulative_payers"),
        F.try_divide(cumulative_payers, "roster_size").alias("payer_share"),
    )


def promise_outcomes(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each promise to pay made through ``as_of``, its first subsequent payment and whether it was kept.

    An unpaid promise is open until its due date has passed, and broken afterwards.
    """
    tables = open_tables(spark, source)
    events = build_promise_events(
        feeds.comments(tables).filter(through_date(F.col("create_date"), as_of)),
        feeds.payments(tables).filter(through_date(F.col("day"), as_of)),
    )
    status = (
        F.when(F.col("kept"), "kept")
        .when(F.col("due_day") >= F.lit(as_of), "open")
        .otherwise("broken")
    )
    return with_first_payment(events).withColumn("status", status).drop("kept")


def unconfirmed_payment_claims(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the customer-days on which an agent recorded a payment that has no match in the payment feed.

    Such a comment becomes the customer's best outcome in the master view. A claim is confirmed by a valid payment
    within three days before or after it, so it is evaluated three days later. The report covers claims evaluated
    in the month to date, including those made in the last three days of the previous month.
    """
    tables = open_tables(spark, source)
    grace_period = timedelta(days=CLAIM_DAYS)
    in_claim_period = between_days(
        F.col("create_date"), month_start(as_of) - grace_period, as_of - grace_period
    )
    comments = CommentLabels(tables).with_outcome(
        feeds.comments(tables).filter(in_claim_period)
    )
    claims = comments.filter(F.col("outcome").isin(*PAYMENT_OUTCOMES)).select(
        KEY, "day", F.lit(True).alias("claim")
    )
    payments = (
        feeds.payments(tables)
        .filter(feeds.is_valid_payment())
        .select(KEY, "day", F.col("day").alias("paid_on"))
    )
    last_payment_day = F.max("paid_on").over(
        Window.partitionBy(KEY).orderBy(F.unix_date("day"))
    )
    confirmations = F.count("paid_on").over(
        day_window([KEY], "day", -CLAIM_DAYS, CLAIM_DAYS)
    )
    return (
        drop_null_keys(union_by_name([claims, payments]))
        .groupBy(KEY, "day")
        .agg(F.count("claim").alias("claims"), F.max("paid_on").alias("paid_on"))
        .withColumns(
            {"previous_payment_day": last_payment_day, "confirmations": confirmations}
        )
        .filter((F.col("claims") > 0) & (F.col("confirmations") == 0))
        .select(KEY, F.col("day").alias("claim_day"), "claims", "previous_payment_day")
    )


def payment_roll_rates(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute ageing bucket transitions for allocated customers from the end of last month to ``as_of``.

    Buckets are based on calendar months since the last valid payment, or ``never``. ``roll_rate`` is the share of
    ``from_bucket`` customers now in ``to_bucket``. Payers reset to the first bucket; the others roll forward with age.
    """
    tables = open_tables(spark, source)
    cutoffs = {"from_bucket": month_start(as_of) - ONE_DAY, "to_bucket": as_of}
    last_payments = (
        feeds.payments(tables)
        .filter(feeds.is_valid_payment())
        .groupBy(KEY)
        .agg(
            *(
                F.max(F.when(through_date(F.col("day"), day), F.col("day"))).alias(name)
                for name, day in cutoffs.items()
            )
        )
    )

    def assign_bucket(name: str) -> Column:
        age_months = calendar_months_apart(F.col(name), F.lit(cutoffs[name]))
        return (
            F.when(F.col(name).isNull(), "never")
            .otherwise(recency_bucket(age_months))
            .alias(name)
        )

    customers = align_to_roster(last_payments, build_roster(tables))
    transitions = customers.groupBy(*map(assign_bucket, cutoffs)).agg(
        F.count("*").alias("customers")
    )
    bucket_size = F.sum("customers").over(Window.partitionBy("from_bucket"))
    return transitions.withColumn("roll_rate", F.col("customers") / bucket_size)


def payment_attribution(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Attribute each payment in the month to the customer's last touch on that day or in the previous seven days.

    A touch is an agent comment, an answered call or an app login; ties are broken in that order.
    Touches are pre-aggregated by customer and day, so payments are never joined to individual touches.
    """
    tables = open_tables(spark, source)
    payments = (
        drop_null_keys(feeds.payments(tables))
        .filter(in_calendar_month(F.col("day"), as_of))
        .select("row_id", KEY, "day", F.col("amt_payment").alias("amount"))
    )
    channels = {
        "comment": (feeds.comments(tables), "create_date"),
        "call": (feeds.calls(tables).filter("answered"), "answer_date"),
        "login": (feeds.logins(tables), "create_date"),
    }
    lookback_start = month_start(as_of) - timedelta(days=ATTRIBUTION_DAYS)
    touches = [
        drop_null_keys(feed)
        .filter(between_days(F.col(timestamp_col), lookback_start, month_end(as_of)))
        .select(
            KEY,
            F.col(timestamp_col).cast("date").alias("day"),
            F.col(timestamp_col).alias(channel),
        )
        for channel, (feed, timestamp_col) in channels.items()
    ]
    lookback_window = day_window([KEY], "day", -ATTRIBUTION_DAYS, 0)
    latest_touches = (
        union_by_name(
            [payments.select(KEY, "day", F.lit(True).alias("paid")), *touches]
        )
        .groupBy(KEY, "day")
        .agg(*(F.max(name).alias(name) for name in ["paid", *channels]))
        .withColumns(
            {channel: F.max(channel).over(lookback_window) for channel in channels}
        )
        .filter("paid")
    )
    touch_at = F.greatest(*channels)
    last_channel = F.coalesce(
        *(F.when(F.col(channel) == touch_at, channel) for channel in channels),
        F.lit("none"),
    )
    return salted_join(payments, latest_touches, [KEY, "day"]).select(
        "row_id",
        KEY,
        F.col("day").alias("payment_day"),
        "amount",
        last_channel.alias("channel"),
        touch_at.alias("touch_at"),
    )
