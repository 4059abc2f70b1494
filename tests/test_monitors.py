"""Test weekly and daily reports on small logs against hand-computed results."""

import datetime as dt

from playmart.functions.times import DAY_MS
from playmart.quality.monitors import find_key_drift, check_delivery_volumes
from playmart.reports.subscriptions import count_subscription_movements
from tests.comparing import assert_rows
from tests.samples import MONDAY, MONDAY_MS, make_event, make_dataframe, table


def day(offset: int) -> dt.date:
    return MONDAY.date() + dt.timedelta(offset)


def test_subscription_movements_ignore_stale_levels_and_include_empty_weeks(spark):
    def make_user_event(
        day_offset: int, user: str, level: str, page: str = "NextSong"
    ) -> dict:
        return make_event(
            ts=MONDAY_MS + day_offset * DAY_MS, user_id=user, level=level, page=page
        )

    upgrade = make_user_event(1, "1", "free", "Submit Upgrade")
    upgrade_events = [
        make_user_event(0, "1", "free"),
        upgrade,
        upgrade,
        make_user_event(2, "1", "paid"),
        make_user_event(3, "1", "free"),
    ]
    downgrade_events = [
        make_user_event(0, "2", "free"),
        make_user_event(15, "2", "paid", "Submit Downgrade"),
        make_user_event(16, "2", "paid"),
    ]
    paid_user_events = [
        make_user_event(14, "3", "paid"),
        make_user_event(21, "3", "free"),
    ]
    movements = count_subscription_movements(
        table(spark, "listen_log", upgrade_events + downgrade_events + paid_user_events)
    )
    expected = [
        (day(0), 2, 1, 1, 0, 0, 2),
        (day(7), 0, 0, 0, 0, 2, 2),
        (day(14), 1, 1, 0, 1, 2, 2),
        (day(21), 0, 0, 0, 0, 2, 2),
    ]
    assert_rows(movements, expected)


def test_volume_check_flags_first_week_gap_and_five_week_outage(spark):
    delivery_days = [0, 1, 3, 4, 5, 6, 7, 43]
    result = check_delivery_volumes(
        make_dataframe(spark, "file_date date", [(day(n),) for n in delivery_days])
    )
    statuses = (
        dict.fromkeys(range(44), "missing")
        | dict.fromkeys(delivery_days, "new")
        | {7: "ok"}
    )
    assert_rows(
        result.select("file_date", "status"), [(day(n), s) for n, s in statuses.items()]
    )


def test_key_drift_reports_missing_and_unmapped_keys_per_file(spark):
    lines = [
        ("whole", '{"id": 1, "title": null}'),
        ("renamed", '{"ID": 1, "title": "a"}'),
        ("renamed", '{"title": "b"}'),
        ("renamed", '{"id": 3, "title": "c"}'),
    ]
    drift = find_key_drift(
        make_dataframe(spark, "file_path string, raw_text string", lines),
        ["id", "title"],
    )
    assert_rows(
        drift, [("id", "missing", "renamed", 2), ("ID", "unmapped", "renamed", 1)]
    )
