"""Payment propensity, promise-to-pay and contact uplift models."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.features.promises import (
    PROMISE_COLUMNS,
    build_promise_events,
    with_first_payment,
)
from duebook.features.roster import build_roster
from duebook.functions.dates import in_calendar_month
from duebook.functions.keys import KEY
from duebook.models.history import (
    HISTORY_FEATURES,
    build_daily_activity,
    has_activity_within,
    with_history,
)
from duebook.models.scoring import SCORE_DIGITS, LogisticScorer, save_model_and_metrics
from duebook.operators.sequences import day_window
from duebook.period import DEFAULT_AS_OF, ONE_DAY, month_end, month_start
from duebook.session import run_concurrently
from duebook.sources import feeds
from duebook.sources.outputs import OutputFolder
from duebook.sources.scratch import stage
from duebook.sources.tables import Source, Tables, open_tables

# A trial consists of a one-week contact window and a two-week payment window that starts after the contact.
CONTACT_DAYS = 7
RESPONSE_DAYS = 14
# Minimum increase in payment probability that justifies a contact.
MIN_UPLIFT = 0.01

# Keep regularization low: it holds a certain payer's probability below 1, and that gap would be mistaken for uplift.
_UPLIFT_SHRINKAGE = 0.002
_CHANNELS = {"agent": "comments", "dialer": "calls"}


def payment_propensity(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each allocated customer's probability of paying this month, with the actual outcome.

    The model is trained on last month's outcomes with features as of that month's start, then applied to
    features as of this month's start. Data dated in this month never affects a score.
    """
    tables = open_tables(spark, source)
    this_month = month_start(as_of)
    last_month = month_start(this_month - ONE_DAY)
    is_train = F.col("day") == F.lit(last_month)
    paid = F.when(
        is_train, has_activity_within("payments", 0, month_end(last_month).day - 1)
    ).otherwise(has_activity_within("payments", 0, month_end(this_month).day - 1))
    observations = build_roster(tables).withColumn(
        "day", F.explode(F.lit([last_month, this_month]))
    )
    examples = stage(
        with_history(
            observations,
            build_daily_activity(tables, last_month, month_end(as_of)),
            paid=paid,
        )
    )

    scorer = LogisticScorer.fit(examples.filter(is_train), HISTORY_FEATURES, "paid")
    scored = scorer.score(examples.filter(~is_train)).select(KEY, "score", "paid")
    save_model_and_metrics(
        scorer, scored, "paid", OutputFolder(spark, output_dir), "payment_propensity"
    )
    return scored


def promise_keep_model(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the probability that each promise made and due this month is kept, with the actual outcome.

    The model is trained on promises due before this month. Its only features are the time allowed to pay
    and the customer's activity before the day the promise was made.
    """
    tables = open_tables(spark, source)
    made_on = F.col("promise_day")
    due_on = F.col("due_day")
    is_train = due_on < F.lit(month_start(as_of))
    promises = (
        with_first_payment(
            build_promise_events(feeds.comments(tables), feeds.payments(tables))
        )
        .filter(
            is_train
            | (in_calendar_month(made_on, as_of) & in_calendar_month(due_on, as_of))
        )
        .select(
            *PROMISE_COLUMNS,
            "kept",
            made_on.alias("day"),
            F.log1p(F.datediff(due_on, made_on)).alias("time_allowed"),
        )
    )
    examples = stage(
        with_history(promises, build_daily_activity(tables, None, month_end(as_of)))
    )

    scorer = LogisticScorer.fit(
        examples.filter(is_train), ["time_allowed", *HISTORY_FEATURES], "kept"
    )
    scored = scorer.score(examples.filter(~is_train)).select(
        *PROMISE_COLUMNS, "score", "kept"
    )
    save_model_and_metrics(
        scorer, scored, "kept", OutputFolder(spark, output_dir), "promise_keeping"
    )
    return scored


def contact_uplift(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate each allocated customer's payment probability without contact and the uplift from a call next week.

    Each past week with contacts is a trial. The treatment is an agent or dialer contact attempt, and the outcome is
    a payment in the two weeks starting the next day. For untreated customers, that window is based on the week's
    mean first-contact day. A single regression with channel-by-history interaction terms then scores every action.
    ``best_action`` is ``agent``, ``dialer`` or ``leave``. Metrics are computed on the latest trial, using a
    separate model fitted with that trial held out.

    Contacts were not randomly assigned. The estimate adjusts for confounders captured by the history features,
    but not for anything else that agents knew.
    """
    tomorrow = as_of + ONE_DAY
    examples, latest_start = _build_trials(open_tables(spark, source), tomorrow)
    interactions = {
        f"{channel}_{feature}": F.col(channel) * F.col(feature)
        for channel in _CHANNELS
        for feature in HISTORY_FEATURES
    }
    trials = examples.withColumns(interactions)

    def fit_before(cutoff: date) -> LogisticScorer:
        features = [*HISTORY_FEATURES, *_CHANNELS, *interactions]
        return LogisticScorer.fit(
            trials.filter(F.col("day") < F.lit(cutoff)),
            features,
            "paid",
            _UPLIFT_SHRINKAGE,
        )

    scorer, validation_scorer = run_concurrently(
        spark, fit_before, [tomorrow, latest_start]
    )
    holdout = validation_scorer.score(
        trials.filter(F.col("day") == F.lit(latest_start))
    )
    save_model_and_metrics(
        scorer, holdout, "paid", OutputFolder(spark, output_dir), "contact_uplift"
    )

    predictions = examples.filter(F.col("day") == F.lit(tomorrow))
    for action in ("leave", *_CHANNELS):
        scenario = predictions.withColumns(
            {channel: F.lit(int(channel == action)) for channel in _CHANNELS}
        )
        predictions = scorer.score(scenario.withColumns(interactions), f"if_{action}")
    agent, dialer = (
        F.round(F.col(f"if_{channel}") - F.col("if_leave"), SCORE_DIGITS)
        for channel in _CHANNELS
    )
    best_action = F.when(F.greatest(agent, dialer) < MIN_UPLIFT, "leave").when(
        agent > dialer, "agent"
    )
    return predictions.select(
        KEY,
        F.col("if_leave").alias("chance_if_left"),
        agent.alias("agent_uplift"),
        dialer.alias("dialer_uplift"),
        best_action.otherwise("dialer").alias("best_action"),
    )


def _build_trials(tables: Tables, tomorrow: date) -> tuple[DataFrame, date]:
    """Build each customer's features, treatments and outcome for every trial start ``day`` and for ``tomorrow``.

    Return the examples and the start date of the latest trial.
    """
    activity = stage(build_daily_activity(tables, None, tomorrow - ONE_DAY))
    day = F.col("day")
    cutoff = tomorrow - timedelta(days=CONTACT_DAYS + RESPONSE_DAYS)
    is_contact = sum(map(F.col, _CHANNELS.values())) > 0
    day_offset = F.pmod(F.datediff(day, F.lit(cutoff)), F.lit(CONTACT_DAYS))
    week = F.date_sub(day, day_offset).alias("week")
    first_contacts = (
        activity.filter(is_contact)
        .groupBy(KEY, week)
        .agg(F.min(day_offset).alias("at"))
    )
    mean_offsets = dict(
        first_contacts.filter(F.col("week") <= F.lit(cutoff))
        .groupBy("week")
        .agg(F.round(F.avg("at")))
        .collect()
    )
    start_dates = F.lit([tomorrow, *mean_offsets])

    treatments = {
        channel: has_activity_within(metric, 0, CONTACT_DAYS - 1).cast("int")
        for channel, metric in _CHANNELS.items()
    }
    first_contact = F.min(F.when(is_contact, day)).over(
        day_window([KEY], "day", 0, CONTACT_DAYS - 1)
    )
    trial_window = day_window([KEY], "day", 1, CONTACT_DAYS + RESPONSE_DAYS - 1)
    payment_days = F.collect_list(F.when(F.col("payments") > 0, day)).over(trial_window)
    observations = build_roster(tables).withColumn("day", F.explode(start_dates))
    examples = with_history(
        observations,
        activity,
        first_contact=first_contact,
        paid_on=payment_days,
        **treatments,
    )

    mean_offset = F.map_from_arrays(start_dates, F.lit([0.0, *mean_offsets.values()]))[
        day
    ].cast("int")
    index_date = F.coalesce("first_contact", F.date_add(day, mean_offset))
    paid = F.exists(
        "paid_on",
        lambda payment_day: F.datediff(payment_day, index_date).between(
            1, RESPONSE_DAYS
        ),
    )
    return stage(
        examples.withColumn("paid", paid).drop("first_contact", "paid_on")
    ), max(mean_offsets, default=cutoff)
