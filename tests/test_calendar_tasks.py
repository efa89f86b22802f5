"""However many nights the calendars hold, a task gets a bounded number of them."""

from __future__ import annotations

import re

import pytest

from lodgekit.plans import calendar_history, forecast, nights

JOBS = {
    "occupancy_history": nights.settled_calendar,
    "booking_forecast": forecast.open_nights,
    "unbookable_gaps": nights.unbookable_gaps,
    "demand_peaks": nights.demand_peaks,
    "booking_pace": calendar_history.booking_pace,
    "calendar_price_changes": calendar_history.calendar_price_changes,
    "price_cut_effect": nights.price_cut_effect,
}


@pytest.fixture(scope="module")
def calendar(spark):
    # Made up: two snapshots of one city, 40 listings with 50 nights each.
    return spark.range(4000).selectExpr(
        "id % 40 AS listing_id", "date_add(DATE'2025-03-01', int(id / 40) % 50) AS date", "if(id % 3 = 0, 'f', 't') AS available", "'$80.00' AS price",
        "'2' AS minimum_nights", "concat('2025-0', 1 + int(id / 2000), '-01_rome_calendar.csv.gz') AS file_name",
    )


@pytest.mark.parametrize("name", JOBS)
def test_tasks_follow_the_number_of_nights(name, calendar, monkeypatch):
    monkeypatch.setattr(calendar_history, "ROWS_A_TASK", 100)
    plan = JOBS[name](calendar)._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"hashpartitioning\(city#\d+, listing_id#\d+L, (\d+)\), REPARTITION_BY_NUM", plan)
    counted = 2000 if name in ("unbookable_gaps", "demand_peaks") else 4000
    assert [int(n) for n in dealt] == [counted // 100]
    below = plan[plan.index("REPARTITION_BY_NUM"):]
    gathered = [keys for keys in re.findall(r"Aggregate\(keys=\[[^]]*", below) if "listing_id" in keys]
    if counted == 2000:  # 64 dates of a listing are one row before they are dealt out
        assert gathered and all("available#" in keys and "_groupingexpression#" in keys and not re.search(r"\bdate#", keys) for keys in gathered)
    else:
        assert not gathered  # nights are not gathered before they are dealt out
    assert "regexp_extract" not in plan  # file names are taken apart in the small table only


def test_packed_dates_are_few_rows_and_come_back_whole(spark, calendar):
    # Made up: besides the calendar, dates before 1970 and a missing one, each twice.
    odd = spark.sql("SELECT 7L AS listing_id, d AS date, a AS available FROM VALUES (DATE'1969-12-31'), (DATE'1900-03-01'), (NULL) v(d), VALUES ('t'), ('t'), (NULL) w(a)")
    rows = calendar.select("listing_id", "date", "available").union(odd)
    packed = nights.packed_dates(rows)
    assert packed.count() <= 40 * 2 * 2 + 6
    back = nights.unpacked_dates(packed).select(*rows.columns)
    assert sorted(map(str, back.collect())) == sorted(map(str, rows.distinct().collect()))
