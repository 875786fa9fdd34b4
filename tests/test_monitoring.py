"""Tests that compare daily forecast errors with an hour-by-hour reference calculation."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from sensorloom.plans.demand.monitoring import compute_daily_errors


def test_daily_errors_match_reference_without_join_after_explode(spark):
    def hour_to_date(hour):
        return date(1970, 1, 1) + timedelta(hour // 24)

    trips = {hour: hour % 7 for hour in range(-30, 60) if hour % 5}
    forecasts = {
        hour: [hour + horizon / 4 for horizon in range(24)]
        for hour in (-24, -1, 3, 23, 24, 47, 59)
    }
    errors_by_date = defaultdict(list)
    for origin, predictions in forecasts.items():
        for hour, prediction in enumerate(predictions, origin + 1):
            if hour in trips:
                errors_by_date[hour_to_date(hour)].append(
                    (hour, abs(prediction - trips[hour]))
                )

    def create_hourly_df(values, column_ddl):
        rows = [
            ("z", hour_to_date(hour), hour, value) for hour, value in values.items()
        ]
        return spark.createDataFrame(
            rows, f"zip string, day date, hour bigint, {column_ddl}"
        )

    counts_df = create_hourly_df(trips, "trips bigint").selectExpr(
        "*", "745L AS buffer_trips"
    )
    errors_df = compute_daily_errors(
        create_hourly_df(forecasts, "prediction array<double>"), counts_df
    )
    assert {
        row.target_date: (row.pairs, row.hours, row.mae) for row in errors_df.collect()
    } == {
        target_date: (
            len(pairs),
            len(dict(pairs)),
            pytest.approx(np.mean(pairs, axis=0)[1]),
        )
        for target_date, pairs in errors_by_date.items()
    }
    plan_after_explode = (
        errors_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Generate")[0]
    )
    assert "Join" not in plan_after_explode
