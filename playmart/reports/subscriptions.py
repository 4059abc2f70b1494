"""Reports on free-to-paid conversion and subscription changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from playmart.functions.conditions import (
    DOWNGRADE_PAGE,
    FREE,
    PAID,
    PLAY_PAGE,
    UPGRADE_OFFER_PAGE,
    UPGRADE_PAGE,
    at_level,
    has_time_and_user,
    is_play,
    on_page,
    present,
)
from playmart.functions.times import SECOND_MS, ms_to_timestamp, week_start
from playmart.operators.dedup import last_per_key
from playmart.operators.events import scan_sessions, session_events
from playmart.operators.joins import lookup_join
from playmart.operators.periods import build_date_spine
from playmart.operators.scans import (
    lead,
    forward_fill,
    lag,
    scan_groups,
    scan_in_blocks,
    exclusive_running_sum,
)
from playmart.operators.unions import union_with_label
from playmart.operators.walks import compute_hitting_probability
from playmart.sources.scratch import materialize
from playmart.sources.tables import read_log


def compute_upgrade_funnel(log: DataFrame) -> DataFrame:
    """Compute the ordered funnel of free play, upgrade page view, upgrade and paid play.

    A user reaches each step at the earliest matching event at or after the previous step, in any
    session.
    """
    events = log.filter(has_time_and_user())
    later_steps = [
        on_page(UPGRADE_OFFER_PAGE),
        on_page(UPGRADE_PAGE),
        is_play() & at_level(PAID),
    ]
    free_plays = events.filter(is_play() & at_level(FREE))
    step_users = free_plays.groupBy("user_id").agg(F.min("ts").alias("reached_at"))
    steps = [
        step_users.withColumns({"step": lit(1), "waited_ms": lit(None).cast("bigint")})
    ]
    for step, condition in enumerate(later_steps, start=2):
        step_events = events.filter(condition).select("user_id", "ts", "arrival_no")
        joined = lookup_join(
            step_events, steps[-1].select("user_id", "reached_at"), ["user_id"]
        )
        elapsed_ms = col("ts") - col("reached_at")
        step_users = (
            joined.filter(elapsed_ms >= 0)
            .groupBy("user_id")
            .agg(F.min("ts").alias("reached_at"), F.min(elapsed_ms).alias("waited_ms"))
        )
        steps.append(materialize(step_users.withColumn("step", lit(step)), "funnel"))

    def build_step_metrics(step: int):
        is_current, is_previous = (col("step") == number for number in (step, step - 1))
        return struct(
            lit(step).alias("step"),
            count_if(is_current).alias("users"),
            try_divide(count_if(is_current), count_if(is_previous)).alias("conversion"),
            avg(when(is_current, col("waited_ms") / SECOND_MS)).alias("mean_seconds"),
        )

    step_metrics = array(*map(build_step_metrics, range(1, len(steps) + 1))).alias(
        "steps"
    )
    return (
        reduce(DataFrame.unionByName, steps).agg(step_metrics).select(inline("steps"))
    )


def attach_level_as_of(log: DataFrame) -> DataFrame:
    """Attach the user's latest upgrade or downgrade at or before each play, across all sessions.

    This as-of join orders changes and plays on one timeline per user and forward-fills the latest
    change, so each play matches at most one change.
    """
    new_level = when(on_page(UPGRADE_PAGE), PAID).otherwise(FREE)
    change = when(~is_play(), struct(new_level.alias("level"), "ts"))
    events = log.filter(
        has_time_and_user() & on_page(PLAY_PAGE, UPGRADE_PAGE, DOWNGRADE_PAGE)
    )
    timeline = events.select(
        "user_id",
        "ts",
        is_play().alias("is_play"),
        "arrival_no",
        "level",
        change.alias("change"),
    )
    order_by = ["ts", "is_play", "arrival_no"]
    filled = scan_groups(
        timeline, ["user_id"], order_by, in_force=forward_fill("change")
    )
    return filled.filter("is_play").select(
        "arrival_no",
        "user_id",
        col("level").alias("logged_level"),
        col("in_force.level").alias("level_as_of"),
        ms_to_timestamp("in_force.ts").alias("changed_at"),
        coalesce(col("level") != col("in_force.level"), lit(False)).alias("mismatch"),
    )


def compute_page_upgrade_probability(log: DataFrame) -> DataFrame:
    """Compute the probability, per page, that a free user upgrades before the session ends.

    Navigation is modelled as a Markov chain with transition probabilities from free-tier events.
    """
    visits = session_events(log, "page", "level").filter(
        at_level(FREE) & present("page")
    )
    transitions = (
        scan_sessions(visits, dst=lead("page"))
        .groupBy(col("page").alias("src"), "dst")
        .agg(count("*").alias("weight"))
    )
    transitions = materialize(transitions, "moves")
    exits = F.sum(when(present("dst"), 0).otherwise(col("weight")))
    pages = transitions.groupBy("src").agg(
        F.sum("weight").alias("visits"), exits.alias("exits")
    )
    capped_probability = least(coalesce("chance", lit(0.0)), lit(1.0))
    probability = when(col("src") == UPGRADE_PAGE, 1.0).otherwise(capped_probability)
    return pages.join(
        compute_hitting_probability(transitions, UPGRADE_PAGE), "src", "left"
    ).select(
        col("src").alias("page"), "visits", "exits", probability.alias("probability")
    )


def count_subscription_movements(log: DataFrame) -> DataFrame:
    """Count sign-ups and changes in the number of paying users for every week of the log.

    Sessions may report a stale level, so only submitted upgrades and downgrades change a user's
    level, and consecutive duplicate submissions are ignored. A user's first event counts as their
    sign-up. Their initial level is the one their first submission switches from or, if they have
    no submissions, their first logged level.
    """
    events = log.filter(has_time_and_user()).withColumn("pays", on_page(UPGRADE_PAGE))
    is_submission = on_page(UPGRADE_PAGE, DOWNGRADE_PAGE)
    first_level = min_by("level", when(present("level"), struct("ts", "arrival_no")))
    first_is_upgrade = min_by(
        "pays", when(is_submission, struct("ts", -col("arrival_no")))
    )
    sign_ups = events.groupBy("user_id").agg(
        F.min("ts").alias("ts"),
        coalesce(~first_is_upgrade, first_level == PAID).alias("pays"),
    )
    submissions = events.filter(is_submission).select(
        "user_id", "ts", "pays", "arrival_no"
    )
    submissions = materialize(last_per_key(submissions, ["user_id", "ts"]), "submits")
    with_previous = scan_groups(
        submissions, ["user_id"], ["ts"], paid_before=lag("pays")
    )
    changes = with_previous.filter(~col("pays").eqNullSafe(col("paid_before")))

    is_sign_up = col("move") == "sign_up"
    is_paid = col("pays")
    movements = union_with_label("move", {"sign_up": sign_ups, "change": changes})
    weekly = movements.groupBy(week_start("ts").alias("week_start")).agg(
        count_if(is_sign_up).alias("sign_ups"),
        count_if(is_sign_up & is_paid).alias("paid_sign_ups"),
        count_if(~is_sign_up & is_paid).alias("upgrades"),
        count_if(~is_sign_up & ~is_paid).alias("downgrades"),
    )
    week_spine = build_date_spine(
        events.select(week_start("ts").alias("week_start")), "week_start", 7
    )
    weekly = materialize(
        week_spine.join(weekly, "week_start", "left").fillna(0), "weeks"
    )
    net_change = col("paid_sign_ups") + col("upgrades") - col("downgrades")
    balances = scan_in_blocks(
        weekly, [], ["week_start"], paying_at_start=exclusive_running_sum(net_change)
    )
    return balances.withColumn("paying_at_end", col("paying_at_start") + net_change)


def subscription_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly opening and closing paid user counts, sign-ups, upgrades and downgrades."""
    return count_subscription_movements(read_log(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the funnel from free play to upgrade page view, upgrade and first paid play."""
    return compute_upgrade_funnel(read_log(spark, data_dir))


def plays_level_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the subscription level as of each play, flagging mismatches with the logged level."""
    return attach_level_as_of(read_log(spark, data_dir))


def page_upgrade_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the probability that a visit to each page leads to an upgrade within the session."""
    return compute_page_upgrade_probability(read_log(spark, data_dir))
