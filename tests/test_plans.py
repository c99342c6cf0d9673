"""Plan properties: no Python evaluation, pushed-down filters, results independent of partitioning."""

import pytest

from skytrack.plans import reports

BATCH_REPORTS = [
    "contact_scan", "state_vector_scan", "geofence_feed", "source_fallback", "sessionize_flights", "classify_address",
    "detect_anomalies", "rolling_baseline", "regular_callsigns", "baseline_alerts", "daily_summary", "top_callsigns",
    "recent_anomalies", "flight_digest", "briefing_inputs", "render_corpus", "briefing_index",
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_python_evaluation(spark, sample_dir, name):
    plan = plan_text(getattr(reports, name)(spark, sample_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_contacts_are_trimmed_without_patterns(spark, sample_dir):
    from skytrack.plans.workspace import Workspace

    assert "regexp_replace" not in plan_text(Workspace(spark, sample_dir).normalized)


def test_date_filters_reach_the_scan(spark, sample_dir):
    # The lookback bounds reach both the stored anomaly scan and the materialized flights scan.
    plan = plan_text(reports.daily_traffic(spark, sample_dir))
    assert "PushedFilters: [IsNotNull(detected_at), GreaterThanOrEqual(detected_at" in plan
    assert "GreaterThanOrEqual(first_seen" in plan


def test_stored_history_outside_reach_skips_the_shuffle(spark, sample_dir):
    from skytrack.operators import flights
    from skytrack.plans.workspace import Workspace

    ws = Workspace(spark, sample_dir)
    plan = plan_text(flights.merged_flights(ws.t.flight_log, ws.normalized))
    # The stored flights are read twice: a filtered side joins the window, the rest passes straight through.
    assert plan.count("flight_log.parquet") >= 2


def test_flight_points_are_sorted_once(spark, sample_dir):
    from skytrack.operators import flights
    from skytrack.plans.workspace import Workspace

    ws = Workspace(spark, sample_dir)
    plan = plan_text(flights.merged_flights(ws.t.flight_log, ws.normalized))
    # Two sorts serve the points of each scan; a single one serves all windows that make flights of them.
    assert plan.count("- Sort [icao_hex") == 3


def test_results_do_not_depend_on_partitioning(spark, sample_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(tuple(r) for r in reports.sessionize_flights(spark, sample_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(tuple(r) for r in reports.sessionize_flights(spark, sample_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
