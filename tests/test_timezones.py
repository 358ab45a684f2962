"""Reports over timestamp_ntz data give the same answer whatever the session time zone."""

import pytest

from shoplens.plans import analytics, ledger, reports

JOBS = {
    "incident_rate": ledger.incident_rate,
    "unsold_products": analytics.unsold_products,
    "anomalous_orders": analytics.anomalous_orders,
    "sales_time_series": analytics.sales_time_series,
    "region_status_summary": reports.region_status_summary,
    "sales_forecast": analytics.sales_forecast,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_answer_in_any_session_zone(spark, sf001, name):
    old = spark.conf.get("spark.sql.session.timeZone")
    answers = []
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            answers.append(sorted(map(str, map(tuple, JOBS[name](spark, sf001).collect()))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert answers[0] == answers[1] == answers[2]
