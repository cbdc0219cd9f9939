"""Long outlooks on small hand-made series."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from gridflux.plans import long_outlooks
from gridflux.session import work_path


def hourly(first: datetime, hours: int):
    return [first + timedelta(hours=h) for h in range(hours)]


def test_gas_use_is_corrected_to_a_normal_month(spark):
    # January has 10 degree days an hour in 2023 and 20 in 2024; use is 1 + 2 x hdd.
    temps = [("EMBER", ts, t) for year, t in ((2023, 55.0), (2024, 45.0)) for ts in hourly(datetime(year, 1, 5), 48)]
    temps += [("EMBER", datetime(2024, 1, 20), None), ("EMBER", datetime(2025, 1, 1), 0.0)]
    rows = long_outlooks.normalized_use(
        spark.createDataFrame(temps, "region string, ts timestamp_ntz, mean_t double"),
        spark.createDataFrame([("EMBER", 1.0, 2.0, 0.0)], "region string, intercept double, b_hdd double, b_hdd_sq double"),
        spark.createDataFrame([("EMBER", date(2024, 1, 1), 30_000.0)], "region string, month date, actual_mmcf double"),
        "2025-01-01").orderBy("month").collect()
    cold, mild = 41.0 * 744, 21.0 * 744
    assert [r.month.year for r in rows] == [2023, 2024]
    assert [r.modelled_mmcf for r in rows] == pytest.approx([mild, cold])
    assert [r.normal_mmcf for r in rows] == pytest.approx([(cold + mild) / 2] * 2)
    assert rows[0].normalized_mmcf is None
    assert rows[1].normalized_mmcf == pytest.approx(30_000 + (mild - cold) / 2)


def burn_rows(spark, after: float):
    """STEADY burns on to the end; SHORT has too few hours and GONE none on the last day."""
    rows = [("STEADY", "EMBER", "NG", ts, 100.0 if ts < datetime(2025, 6, 28) else after)
            for ts in hourly(datetime(2025, 6, 1), 28 * 24)]
    rows += [("SHORT", "EMBER", "NG", ts, 7.0) for ts in hourly(datetime(2025, 6, 23), 120)]
    rows += [("GONE", "CORAL", "NG", ts, 9.0) for ts in hourly(datetime(2025, 6, 1), 400)]
    return spark.createDataFrame(rows, "respondent string, region string, fuel_type string, ts timestamp_ntz, mw double")


def test_power_burn_is_forecast_from_the_past_alone(spark):
    def temps(first, hours):
        return spark.createDataFrame([("EMBER", ts, 70.0 + ts.day % 5) for ts in hourly(first, hours)],
                                     "region string, ts timestamp_ntz, mean_t double")

    made = [{(r.day, r.region): r for r in long_outlooks.burn_forecast(
        burn_rows(spark, after), temps(datetime(2025, 6, 1), 672), temps(datetime(2025, 6, 27), 240),
        "2025-06-27", "2025-07-20").collect()} for after in (100.0, 999.0)]
    assert {k: r.forecast_mmcf for k, r in made[0].items()} == {k: r.forecast_mmcf for k, r in made[1].items()}
    assert len(made[0]) == 2 * 23 and {region for _, region in made[0]} == {"EMBER", None}
    first = made[1][date(2025, 6, 28), None]
    assert first.forecast_mmcf == pytest.approx(2400 * 0.0072)
    assert first.actual_mmcf == pytest.approx(24 * 999 * 0.0072)
    assert made[0][date(2025, 7, 1), "EMBER"].actual_mmcf is None


def test_a_rerun_replaces_only_its_own_date(spark):
    path = work_path(spark, "dated")

    def publish(day: int, values: list[float]):
        batch = spark.createDataFrame([(None if k else "EMBER", v, date(2025, 6, day)) for k, v in enumerate(values)],
                                      "region string, value double, published date")
        return sorted(r.value for r in long_outlooks.publish_dated(spark, path, batch, ["published"]).collect())

    assert publish(1, [1.0, 2.0]) == [1.0, 2.0]
    assert publish(2, [3.0]) == [3.0]
    assert publish(2, [4.0, 5.0]) == [4.0, 5.0]
    assert publish(1, [6.0]) == [6.0]
    assert sorted(r.value for r in long_outlooks.sinks.stored_table(spark, path).collect()) == [4.0, 5.0, 6.0]
