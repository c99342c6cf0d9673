"""Spark queries against reference SQL run by DuckDB over the same tables."""

import pytest

from skytrack.plans import reports
from skytrack.plans import sql as reference
from tests.compare import assert_same, duck

CASES = [
    ("contact_scan", "clean_contacts"),
    ("sessionize_flights", "sessionized_flights"),
    ("classify_address", "address_classes"),
    ("daily_callsigns", "callsigns_by_date"),
    ("busiest_hour", "busiest_hours"),
    ("peak_day", "busiest_day"),
    ("hourly_activity", "flights_per_hour"),
    ("altitude_distribution", "altitude_bands"),
    ("top_callsigns", "top_callsigns"),
    ("first_flight_per_aircraft", "first_flights"),
    ("flights_on_date", "flights_started_on_date"),
    ("callsign_history", "callsign_flights"),
    ("regular_callsigns", "regular_callsigns"),
    ("missing_regular", "missing_regulars"),
    ("glossary_lookup", "anomaly_definitions"),
    ("anomaly_severity", "anomaly_grades"),
    ("anomalies_on_date", "anomalies_detected_on_date"),
    ("latest_daily_anomalies", "latest_anomalies_per_date"),
    ("table_search", "anomaly_text_search"),
    ("notable_events_scan", "ranked_notable_events"),
    ("baseline_comparison", "baseline_against_average"),
    ("traffic_deviation", "traffic_deviations"),
    ("match_open_flight", "contact_flight_matches"),
    ("activity_intensity", "hourly_intensity"),
    ("anomaly_digest", "stored_anomaly_texts"),
    ("extract_headlines", "archive_headlines"),
    ("flight_digest", "flight_texts"),
    ("extract_summaries", "archive_summaries"),
    ("briefing_archive_scan", "dated_briefings"),
    ("geofence_feed", "geofenced_vectors"),
    ("baseline_alerts", "history_alerts"),
    ("daily_summary", "daily_figures"),
    ("daily_traffic", "lookback_traffic"),
    ("anomaly_rate", "lookback_rate"),
    ("summary_stats", "lookback_headline"),
    ("status_snapshot", "day_so_far"),
    ("state_vector_scan", "decoded_vectors"),
    ("airborne_filter", "airborne_vectors"),
    ("bounding_box_filter", "boxed_vectors"),
    ("radius_filter", "vectors_in_range"),
    ("source_fallback", "scan_sources"),
    ("briefing_index", "archive_index"),
    ("missing_regular_digest", "missing_digests"),
    ("anomaly_types", "recent_types"),
    ("feed_quarantine", "quarantined_feed"),
    ("recent_anomalies", "recent_rows"),
    ("sort_and_page", "recent_page"),
    ("detect_anomalies", "detected_anomalies"),
    ("very_high_altitude", "rule_very_high_altitude"),
    ("low_and_fast", "rule_low_and_fast"),
    ("no_callsign_high", "rule_no_callsign_high"),
    ("military_hex", "rule_military_hex"),
    ("foreign_registration", "rule_foreign_registration"),
    ("unknown_hex", "rule_unknown_hex"),
    ("interesting_callsign", "rule_interesting_callsign"),
    ("normalize_contacts", "normalized_vectors"),
    ("receiver_range", "sectors_heard"),
    ("reception_check", "rings_heard"),
    ("anomaly_episodes", "folded_anomalies"),
]


def test_flight_upsert_matches_reference_sql(spark, sample_dir):
    from skytrack.plans.workspace import Workspace

    assert_same(Workspace(spark, sample_dir).flights, duck(sample_dir), reference.load("flight_upsert"))


def test_row_rules_match_reference_sql(spark, sample_dir):
    fired = reports.detect_anomalies(spark, sample_dir).select("report_id", "rule_no", "anomaly_type")
    assert_same(fired, duck(sample_dir), reference.load("fired_rules"))


def test_rolling_baseline_matches_reference_sql(spark, sample_dir):
    got = {r.date: (r.avg_daily, r.days_sampled, dict(r.daily_counts or {})) for r in reports.rolling_baseline(spark, sample_dir).collect()}
    con = duck(sample_dir)
    sql = (
        "WITH f AS (" + reference.load("merged_flights") + "), counts AS (SELECT first_seen::DATE AS d, count(*) AS n FROM f GROUP BY 1) "
        "SELECT dates.date, c.d, c.n FROM (" + reference.load("flight_dates") + ") dates "
        "LEFT JOIN counts c ON c.d BETWEEN dates.date - 7 AND dates.date - 1"
    )
    want = {}
    for date, d, n in con.execute(sql).fetchall():
        want.setdefault(date, {})
        if d is not None:
            want[date][d] = n
    assert sorted(got) == sorted(want)
    for date, counts in want.items():
        avg = sum(counts.values()) / len(counts) if counts else 0.0
        assert got[date][1] == len(counts) and abs(got[date][0] - avg) < 1e-9 and got[date][2] == counts


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_ingested_contacts_match_reference_sql(spark, request, folder):
    from skytrack.plans.workspace import Workspace

    data_dir = request.getfixturevalue(folder)
    assert_same(Workspace(spark, data_dir).ingest, duck(data_dir), reference.load("ingested_contacts"))


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_scan_stats_match_reference_sql(spark, request, folder):
    from skytrack.plans import jobs

    data_dir = request.getfixturevalue(folder)
    assert_same(jobs.scan_stats(spark, data_dir), duck(data_dir), reference.load("scan_counts"))


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    "job,sql_name",
    [
        ("dashboard_build", "dashboard_counts"),
        ("daily_summary_upsert", "summary_store"),
        ("anomaly_append", "appended_anomalies"),
        ("status_job", "status_rows"),
    ],
)
def test_job_results_match_reference_sql(spark, request, folder, job, sql_name):
    from skytrack.plans import jobs

    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, job)(spark, data_dir), duck(data_dir), reference.load(sql_name))
