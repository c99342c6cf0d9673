"""Default parameters of the surveillance pipeline.

Every operator takes these as arguments; the defaults describe one ground
receiver and the thresholds its anomaly rules were tuned with.
"""

from __future__ import annotations

from dataclasses import dataclass

# Unit conversions and geodesy used by the feed decoder and the geofence.
EARTH_RADIUS_NM = 3440.065
NM_PER_DEGREE = 60.0
FEET_PER_METRE = 3.28084
KNOTS_PER_MS = 1.94384

# Altitude bands of the dashboard histogram: label and exclusive upper edge in feet.
ALTITUDE_BANDS = (
    ("0–1k", 1000),
    ("1k–5k", 5000),
    ("5k–10k", 10000),
    ("10k–18k", 18000),
    ("18k–30k", 30000),
    ("30k–45k", 45000),
    ("45k+", None),
)

# Anomaly rules in evaluation order: rule number and type name.
ROW_RULES = (
    (1, "very_high_altitude"),
    (2, "low_and_fast"),
    (3, "no_callsign_high"),
    (4, "military_hex"),
    (5, "foreign_registration"),
    (6, "unknown_hex"),
    (7, "interesting_callsign"),
)
TRAFFIC_DEVIATION = "traffic_deviation"
MISSING_REGULAR = "missing_regular"
STATION_ADDRESS = "N/A"

NO_SUMMARY = "No summary available."
NO_FLIGHTS = "No flights logged today."
NO_ANOMALIES = "No anomalies detected."
NO_CALLSIGN = "(no callsign)"
DEFAULT_HEADLINE = "Briefing ready"
INSUFFICIENT_HISTORY = "Insufficient history for baseline comparison (first week of operation)."
SUMMARY_MARKER = "EXECUTIVE SUMMARY"


@dataclass(frozen=True)
class Station:
    """Receiver position and the radius it covers."""

    lat: float = 41.4270
    lon: float = -81.3990
    radius_nm: float = 60.0


@dataclass(frozen=True)
class Thresholds:
    """Limits of the row rules and the history rules."""

    high_ft: int = 45000
    low_ft: int = 3000
    fast_kts: float = 200.0
    anonymous_high_ft: int = 20000
    deviation: float = 0.30
    min_history_days: int = 3
    baseline_days: int = 7
    regular_band_minutes: int = 30
    regular_min_days: int = 3
    regular_window_days: int = 7


@dataclass(frozen=True)
class Dashboard:
    """Sizes of the dashboard tables."""

    lookback_days: int = 14
    recent_cap: int = 500
    top_callsigns: int = 25
    page_size: int = 25
    high_rate_per_day: float = 500.0
    digest_cap: int = 80
    missing_shown: int = 12


SESSION_GAP_SECONDS = 2 * 3600
STATION = Station()
THRESHOLDS = Thresholds()
DASHBOARD = Dashboard()


@dataclass(frozen=True)
class ExampleParameters:
    """Parameters of the packaged example queries.

    Jobs never read the wall clock: every time-dependent query takes an
    evaluation time. These defaults fix one, so that example runs over the
    bundled sample tables are reproducible; pass your own for real use.
    """

    as_of: str = "2026-03-28 12:00:00"
    flights_date: str = "2026-03-14"
    anomalies_date: str = "2026-02-25"
    callsign: str = "QXA100"
    history_days: int = 7
    search_text: str = " RcH "
    search_type: str = "interesting_callsign"
    sort_column: str = "altitude_ft"
    sort_descending: bool = True
    page: int = 3
    rewrite_from: str = "2026-03-10"
    rewrite_to: str = "2026-03-14"


EXAMPLE = ExampleParameters()


@dataclass(frozen=True)
class RuleEdit:
    """A change of the row rules' settings: what is no longer listed, and the new speed limit."""

    dropped_countries: tuple[str, ...] = ("Canada",)
    dropped_prefixes: tuple[str, ...] = ("AF",)
    fast_kts: float = 250.0


RULE_EDIT = RuleEdit()
