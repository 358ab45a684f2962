"""Checks for the reports whose figures are derived rather than fixed: invariants and hand-built cases."""

import datetime as dt
from decimal import Decimal


from shoplens.operators import cohorts, timeseries
from shoplens.plans import analytics

ORDER_DDL = (
    "id bigint, user_id bigint, total_amount decimal(18,2), status string, region string, order_date date, "
    "created_at timestamp_ntz, sales_rep_id bigint, promo_code string, discount_applied decimal(18,2)"
)


def _orders(spark, rows):
    return spark.createDataFrame(rows, ORDER_DDL)


def test_cohort_ltv_hand_case(spark):
    ts = dt.datetime
    rows = [
        (1, 1, Decimal("100.00"), "COMPLETED", None, None, ts(2024, 3, 5), None, None, None),
        (2, 1, Decimal("50.00"), "COMPLETED", None, None, ts(2024, 4, 5), None, None, None),
        (3, 2, Decimal("30.00"), "COMPLETED", None, None, ts(2024, 3, 9), None, None, None),
        (4, 2, Decimal("99.00"), "PENDING", None, None, ts(2024, 4, 9), None, None, None),
        (5, 3, None, "COMPLETED", None, None, ts(2024, 3, 10), None, None, None),
    ]
    out = {(r.cohort_month, r.period): r for r in cohorts.cohort_ltv(_orders(spark, rows), "2025-01-01").collect()}
    p0 = out[(dt.date(2024, 3, 1), 0)]
    assert (p0.cohort_size, p0.active_customers, p0.period_revenue) == (3, 3, Decimal("130.00"))
    assert p0.churn_rate == 0.0 and p0.retention_percent == Decimal("100.00")
    p1 = out[(dt.date(2024, 3, 1), 1)]
    assert p1.active_customers == 1 and p1.cumulative_revenue == Decimal("180.00")
    assert p1.retention_percent == Decimal("33.33")
    assert abs(p1.predicted_ltv - 180 * 3) < 0.01 and abs(p1.expected_lifetime_months - 3.0) < 1e-9


def test_cohort_ltv_runs_on_tables(spark, sf001):
    df = analytics.cohort_ltv(spark, sf001)
    rows = df.collect()
    assert rows and all(0 <= r.period <= 12 for r in rows)
    assert all(r.active_customers <= r.cohort_size for r in rows)


def test_sales_forecast_shape(spark, sf001):
    rows = analytics.sales_forecast(spark, sf001).collect()
    hist = [r for r in rows if r.row_type == "HISTORICAL"]
    fc = sorted((r for r in rows if r.row_type == "FORECAST"), key=lambda r: r.month)
    assert len(hist) == 12 and len(fc) == 7
    assert fc[0].month == dt.date(2025, 1, 1) and fc[-1].month == dt.date(2025, 7, 1)
    mean = sum(r.revenue for r in hist) / 12
    for r in fc:
        assert abs(r.lower - 0.8 * mean) < 1e-6 and abs(r.upper - 1.2 * mean) < 1e-6
        assert r.method == "SEASONAL_MEAN" and r.r_squared is None


def test_sales_funnel_hand_case(spark):
    ts = dt.datetime
    users = spark.createDataFrame(
        [(1, ts(2024, 2, 1)), (2, ts(2024, 3, 1)), (3, ts(2022, 1, 1))], "id bigint, registration_date timestamp_ntz"
    )
    rows = [
        (1, 1, Decimal("10.00"), "PENDING", None, None, ts(2024, 5, 1), None, None, None),
        (2, 2, Decimal("20.00"), "COMPLETED", None, None, ts(2024, 5, 2), None, None, None),
        (3, 3, Decimal("5.00"), "CANCELLED", None, None, ts(2024, 5, 3), None, None, None),
    ]
    out = {r.stage: r for r in timeseries.sales_funnel(users, _orders(spark, rows)).collect()}
    assert [out[s].users for s in timeseries.FUNNEL_STAGES] == [2, 3, 2, 1, 1]
    assert out["BROWSE"].conversion_from_previous == 150.0
    assert out["VISIT"].dropouts == -1
    assert out["PURCHASE"].revenue == Decimal("20.00") and out["PURCHASE"].deals == 1
