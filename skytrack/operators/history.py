"""History rules: rolling baseline, regular callsigns, deviations and absences.

All of them work on flights already reduced to small keys (dates, start
times, callsigns), so no job joins every evaluation time to every flight:

* the rolling baseline explodes each daily count to the seven dates it
  serves and groups by target date (no global window);
* the regular-callsign band join puts starts into slots of the day that overlap,
  so that each band lies within one, and first drops callsigns seen in a slot on
  too few dates. Each tick then visits its slot on the dates of its window, and
  the exact bounds apply; the work grows with what may be regular, not with
  ticks x flights;
* the partial-day count at a tick is a running sum per date over start
  times and ticks together.

A flight's start never changes once it is merged, but its callsign can. Rules
that look at callsigns therefore take either plain flights or the spans of
``flights.callsign_spans``; with spans, each tick reads the callsigns as they
stood at its ``known_at`` time (the tick itself, if it has none).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrack.settings import DASHBOARD, MISSING_REGULAR, STATION_ADDRESS, THRESHOLDS, TRAFFIC_DEVIATION, Thresholds


def start_date(c: str = "first_seen") -> Column:
    """UTC date of a timestamp column (a flight's start date by default)."""
    return F.to_date(F.col(c))


def daily_counts(flights: DataFrame) -> DataFrame:
    """Flights per UTC start date, only dates that have flights."""
    return flights.groupBy(start_date().alias("date")).agg(F.count(F.lit(1)).alias("flights"))


def date_spine(*frames_and_columns: tuple[DataFrame, str]) -> DataFrame:
    """Every date from the earliest to the latest date found in the given columns.

    The bounds come from one global aggregate per input; the spine itself is
    generated from that single row, so nothing passes through the Spark driver.
    """
    bounds = None
    for df, column in frames_and_columns:
        b = df.agg(F.min(F.to_date(column)).alias("lo"), F.max(F.to_date(column)).alias("hi"))
        bounds = b if bounds is None else bounds.unionByName(b)
    return bounds.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("date")
    ).where(F.col("date").isNotNull())


def rolling_baseline(flights: DataFrame, dates: DataFrame, days: int = THRESHOLDS.baseline_days) -> DataFrame:
    """Per date: mean flights over the ``days`` previous dates that had flights.

    ``daily_counts`` maps each counted date to its count and is null, like
    the mean's inputs, when no earlier date within reach had flights.
    """
    counts = daily_counts(flights)
    served = counts.select(
        "date", "flights", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("_offset")
    ).select(F.date_add("date", F.col("_offset")).alias("target"), "date", "flights")
    per_target = served.groupBy("target").agg(
        F.avg("flights").alias("avg_daily"),
        F.count(F.lit(1)).alias("days_sampled"),
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("date", "flights")))).alias("daily_counts"),
    )
    return dates.join(per_target, dates["date"] == per_target["target"], "left").select(
        "date",
        F.coalesce("avg_daily", F.lit(0.0)).alias("avg_daily"),
        F.coalesce("days_sampled", F.lit(0)).cast("long").alias("days_sampled"),
        "daily_counts",
    )


def baseline_comparison(flights: DataFrame, dates: DataFrame, days: int = THRESHOLDS.baseline_days) -> DataFrame:
    """Per date: the whole day's count against the rolling average, without a threshold."""
    base = rolling_baseline(flights, dates, days)
    today = daily_counts(flights).withColumnRenamed("flights", "today_count")
    avg, n = F.col("avg_daily"), F.coalesce(F.col("today_count"), F.lit(0))
    pct = F.when(avg == 0, F.lit(0.0)).otherwise(F.abs(n - avg) / avg * 100)
    insufficient = F.col("days_sampled") == 0
    return base.join(today, "date", "left").select(
        "date",
        n.cast("long").alias("today_count"),
        "avg_daily",
        "days_sampled",
        F.when(~insufficient, pct).alias("pct"),
        F.when(~insufficient, F.when(n >= avg, F.lit("above")).otherwise(F.lit("below"))).alias("direction"),
        insufficient.alias("insufficient"),
    )


def counts_at_ticks(flights: DataFrame, ticks: DataFrame) -> DataFrame:
    """Per tick: flights started on the tick's date at or before the tick."""
    starts = flights.groupBy(start_date().alias("date"), F.col("first_seen").alias("t")).agg(
        F.count(F.lit(1)).alias("n")
    ).select("date", "t", "n", F.lit(0).alias("kind"))
    marks = ticks.select(F.to_date("tick").alias("date"), F.col("tick").alias("t"), F.lit(0).cast("long").alias("n"), F.lit(1).alias("kind"))
    running = F.sum("n").over(
        Window.partitionBy("date").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        starts.unionByName(marks)
        .withColumn("today_count", running)
        .where(F.col("kind") == 1)
        .select(F.col("t").alias("tick"), "date", F.col("today_count").cast("long").alias("today_count"))
    )


def traffic_deviation(flights: DataFrame, ticks: DataFrame, th: Thresholds = THRESHOLDS) -> DataFrame:
    """Ticks whose partial-day count differs from the rolling mean by more than the threshold."""
    counts = counts_at_ticks(flights, ticks)
    base = rolling_baseline(flights, counts.select("date").distinct(), th.baseline_days)
    ratio = F.abs(F.col("today_count") - F.col("avg_daily")) / F.col("avg_daily")
    return (
        counts.join(base, "date")
        .where((F.col("avg_daily") != 0) & (ratio > th.deviation))
        .select(
            "tick",
            "today_count",
            "avg_daily",
            "days_sampled",
            (ratio * 100).alias("pct"),
            F.when(F.col("today_count") > F.col("avg_daily"), F.lit("above")).otherwise(F.lit("below")).alias("direction"),
            F.lit(STATION_ADDRESS).alias("icao_hex"),
            F.lit(TRAFFIC_DEVIATION).alias("anomaly_type"),
        )
    )


def _minute_of_day(c: Column) -> Column:
    return F.hour(c) * 60 + F.minute(c)


def _with_knowledge(ticks: DataFrame) -> DataFrame:
    return ticks if "known_at" in ticks.columns else ticks.withColumn("known_at", F.col("tick"))


def _validity(callsigns: DataFrame) -> list[str]:
    """The validity columns of callsign spans; none for plain flights."""
    return [c for c in ("valid_from", "valid_to") if c in callsigns.columns]


def _was_known(callsigns: DataFrame) -> Column:
    """Whether a callsign was the flight's at ``known_at``."""
    if not _validity(callsigns):
        return F.lit(True)
    return (F.col("valid_from") <= F.col("known_at")) & (F.col("valid_to").isNull() | (F.col("known_at") < F.col("valid_to")))


def regular_callsigns(flights: DataFrame, ticks: DataFrame, th: Thresholds = THRESHOLDS, wrap_midnight: bool = False) -> DataFrame:
    """Per tick: callsigns that started near the tick's time of day on enough earlier dates.

    The time-of-day band is ``[tick - band, tick + band]`` on minutes of the
    day. By default it does not wrap midnight (ticks whose band crosses it
    find none), as the band is compared as ``HH:MM`` text.
    """
    band = th.regular_band_minutes
    starts = (
        flights.where(F.col("callsign").isNotNull())
        .select("callsign", "first_seen", *_validity(flights))
        .distinct()
        .select(
            "callsign",
            "first_seen",
            *_validity(flights),
            start_date().alias("date"),
            _minute_of_day(F.col("first_seen")).alias("minute"),
        )
    )
    # A band that begins in one slot ends by the end of the next, so a slot also takes the starts of the one after it.
    width = max(2 * band, 1)
    slot = F.floor(F.col("minute") / width).cast("int")
    starts = starts.repartition("callsign").withColumn("slot", F.explode(F.array(slot, slot - 1)))
    # Only callsigns with enough dates in a slot within one window can be regular. The others are dropped
    # before the ticks multiply the rows, which from here on stay with their callsign.
    # They are ordered by a column, not an expression, so that one sort serves both windows.
    by_date = Window.partitionBy("callsign", "slot").orderBy("_day")
    in_reach = by_date.rangeBetween(1 - th.regular_window_days, th.regular_window_days - 1)
    starts = starts.withColumn("_day", F.unix_date("date")).withColumn("_nth", F.dense_rank().over(by_date))
    starts = starts.withColumn("_dates", F.max("_nth").over(in_reach) - F.min("_nth").over(in_reach) + 1)
    starts = starts.where(F.col("_dates") >= th.regular_min_days).drop("_day", "_nth", "_dates")
    lo = _minute_of_day(F.col("tick") - F.expr(f"INTERVAL {band} MINUTES"))
    hi = _minute_of_day(F.col("tick") + F.expr(f"INTERVAL {band} MINUTES"))
    t = _with_knowledge(ticks).select("tick", "known_at", lo.alias("lo"), hi.alias("hi"))
    if wrap_midnight:
        # A wrapped band is two plain bands: [lo, 1439] and [0, hi].
        plain = t.where(F.col("lo") <= F.col("hi"))
        wrapped = t.where(F.col("lo") > F.col("hi"))
        t = plain.unionByName(wrapped.withColumn("hi", F.lit(24 * 60 - 1))).unionByName(wrapped.withColumn("lo", F.lit(0)))
    else:
        t = t.where(F.col("lo") <= F.col("hi"))
    # Each tick visits the earlier dates of its window in the slot where its band begins.
    buckets = t.select(
        "tick", "known_at", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(th.regular_window_days))).alias("_back")
    ).select(
        "tick",
        "known_at",
        "lo",
        "hi",
        F.date_sub(F.to_date("tick"), F.col("_back")).alias("date"),
        F.floor(F.col("lo") / width).cast("int").alias("slot"),
    )
    window_start = F.col("tick") - F.expr(f"INTERVAL {th.regular_window_days * 24} HOURS")
    hits = (
        buckets.join(starts, ["date", "slot"])
        .where(
            F.col("minute").between(F.col("lo"), F.col("hi"))
            & (F.col("first_seen") >= window_start)
            & (F.col("first_seen") <= F.col("tick"))
            & _was_known(flights)
        )
        .select("tick", "callsign", "date")
        .distinct()
    )
    return (
        hits.groupBy("tick", "callsign")
        .agg(F.count(F.lit(1)).alias("days"))
        .where(F.col("days") >= th.regular_min_days)
    )


def daily_callsigns(flights: DataFrame) -> DataFrame:
    """Distinct non-null callsigns per start date with their first start and flight count."""
    return (
        flights.where(F.col("callsign").isNotNull())
        .groupBy(start_date().alias("date"), "callsign")
        .agg(F.min("first_seen").alias("first_start"), F.count(F.lit(1)).alias("flights"))
    )


def missing_regular(
    flights: DataFrame,
    ticks: DataFrame,
    th: Thresholds = THRESHOLDS,
    wrap_midnight: bool = False,
    regulars: DataFrame | None = None,
) -> DataFrame:
    """Per tick: regulars with no flight started earlier on the tick's date.

    ``regulars`` may pass in already computed :func:`regular_callsigns` rows
    for these ticks.
    """
    if regulars is None:
        regulars = regular_callsigns(flights, ticks, th, wrap_midnight)
    regulars = regulars.withColumn("date", F.to_date("tick"))
    if _validity(flights):
        regulars = regulars.join(_with_knowledge(ticks).select("tick", "known_at"), "tick")
        # Starts and changes fall on scan times, so a date has few different spans of a callsign.
        seen = flights.select(start_date().alias("date"), "callsign", F.col("first_seen").alias("first_start"), *_validity(flights)).distinct()
    else:
        seen = daily_callsigns(flights)
    cond = (
        (regulars["date"] == seen["date"])
        & (regulars["callsign"] == seen["callsign"])
        & (seen["first_start"] <= regulars["tick"])
        & _was_known(flights)
    )
    return regulars.join(seen, cond, "left_anti").select(
        "tick",
        "callsign",
        F.lit(STATION_ADDRESS).alias("icao_hex"),
        F.lit(MISSING_REGULAR).alias("anomaly_type"),
    )


def baseline_alerts(
    flights: DataFrame,
    ticks: DataFrame,
    scan_contacts: DataFrame,
    th: Thresholds = THRESHOLDS,
    regulars: DataFrame | None = None,
    callsigns: DataFrame | None = None,
) -> DataFrame:
    """Both history rules at ticks after a non-empty scan with enough history.

    ``ticks`` has ``tick`` and ``session_id``; ``scan_contacts`` lists the
    session ids that delivered at least one contact; ``regulars`` may pass in
    already computed regular callsigns for these ticks, and ``callsigns`` the
    flights' callsign spans, to read them as they stood at each tick.
    """
    dates = ticks.select(F.to_date("tick").alias("date")).distinct()
    history = rolling_baseline(flights, dates, th.baseline_days).where(F.col("days_sampled") >= th.min_history_days)
    qualifying = (
        ticks.join(scan_contacts.select("session_id").distinct(), "session_id", "left_semi")
        .withColumn("date", F.to_date("tick"))
        .join(history.select("date"), "date", "left_semi")
        .select("tick")
        .distinct()
    )
    tick_times = ticks.select("tick", *[c for c in ticks.columns if c == "known_at"]).distinct()
    deviation = traffic_deviation(flights, tick_times, th).select(
        "tick", F.lit(9).alias("rule_no"), "anomaly_type", "icao_hex", F.lit(None).cast("string").alias("callsign"),
        F.format_string(
            "Traffic is %s%% %s the %s-day average (%s flights so far against %s per day)",
            F.format_number("pct", 1),
            "direction",
            "days_sampled",
            "today_count",
            F.format_number("avg_daily", 1),
        ).alias("description"),
    )
    missing = missing_regular(flights if callsigns is None else callsigns, tick_times, th, regulars=regulars).select(
        "tick", F.lit(10).alias("rule_no"), "anomaly_type", "icao_hex", "callsign",
        F.format_string(
            "Regular callsign %s, usually seen near this time on %s of the last %s days, has not flown today",
            "callsign",
            F.lit(th.regular_min_days),
            F.lit(th.regular_window_days),
        ).alias("description"),
    )
    return deviation.unionByName(missing).join(qualifying, "tick", "left_semi")


def missing_regular_digest(alerts: DataFrame, shown: int = DASHBOARD.missing_shown) -> DataFrame:
    """Per tick: how many regulars are missing, the first few callsigns and how many more.

    Names are counted with a distinct count and ranked with a window whose
    ``<= shown`` limit Spark applies before the shuffle, so only ``shown``
    names per tick ever travel or meet in one row.
    """
    missing = alerts.where(F.col("anomaly_type") == MISSING_REGULAR)
    named = F.col("callsign").isNotNull() & (F.col("callsign") != "")
    counts = missing.groupBy("tick").agg(
        F.count(F.lit(1)).alias("n_missing"),
        F.count_distinct(F.when(named, F.col("callsign"))).alias("_names"),
    )
    names = missing.where(named).select("tick", "callsign").distinct()
    first = names.withColumn("_n", F.row_number().over(Window.partitionBy("tick").orderBy("callsign"))).where(
        F.col("_n") <= shown
    )
    listed = first.groupBy("tick").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_n", "callsign"))), lambda s: s["callsign"]), ", ").alias("_shown")
    )
    more = F.col("_names") - F.least(F.col("_names"), F.lit(shown))
    return counts.join(listed, "tick", "left").select(
        "tick",
        "n_missing",
        F.concat(
            F.coalesce("_shown", F.lit("")),
            F.when(more > 0, F.format_string(", +%d more", more)).otherwise(F.lit("")),
        ).alias("shown"),
    )
