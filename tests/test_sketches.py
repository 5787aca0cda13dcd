"""Test sketch-based estimates against exact results."""

import numpy as np
import pandas as pd
import pytest

from clickmill.analytics import queries
from clickmill.sources.tables import table_path
from tests.support import get_sample_folder


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_folder) -> str:
    return get_sample_folder("sf0.1") if request.param == "sample" else odd_folder


@pytest.fixture
def events(data_dir) -> pd.DataFrame:
    events_pdf = pd.read_parquet(table_path(data_dir, "silver_events"))
    return events_pdf.assign(category_l1=events_pdf.category_code.str.split(".").str[0])


def test_reach_is_within_three_percent_in_every_period(spark, data_dir, events):
    dates = pd.to_datetime(events.event_date)
    period_starts = {
        "day": dates,
        "week": dates - pd.to_timedelta(dates.dt.weekday, "D"),
        "all": dates.clip(upper=dates.min()),
    }
    exact_counts = {
        (grain, *key): (len(user_ids), user_ids.nunique())
        for grain, start in period_starts.items()
        for key, user_ids in events.groupby([start.dt.date, "category_l1"]).user_id
    }
    estimates = queries.approx_reach(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(exact_counts)
    for row in estimates:
        event_count, user_count = exact_counts[row[:3]]
        assert (row.event_count, row.approx_users) == (
            event_count,
            pytest.approx(user_count, rel=0.03),
        )


def test_price_quantiles_are_observed_prices_within_rank_tolerance(
    spark, data_dir, events
):
    priced_events = events[np.isfinite(events.price)].fillna({"event_type": "None"})
    prices_by_group = {
        key: np.sort(prices)
        for key, prices in priced_events.groupby(["category_l1", "event_type"]).price
    }
    estimates = queries.approx_price_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(prices_by_group)
    for row in estimates:
        prices = prices_by_group[row.category_l1, str(row.event_type)]
        assert (row.price_count, row.min_price, row.max_price) == (
            len(prices),
            prices[0],
            prices[-1],
        )
        for percentile in (25, 50, 75, 99):
            ranks = np.flatnonzero(prices == row[f"p{percentile}"]) + 1
            assert (
                np.abs(ranks - percentile / 100 * len(prices)).min()
                <= 0.002 * len(prices) + 1
            )
