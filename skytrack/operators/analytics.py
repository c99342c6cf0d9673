"""Daily figures, dashboard tables and anomaly browsing.

Aggregates run before joins: flights and anomalies are reduced to one row
per date or hour first, and only those small results are joined. Top-k
results use ``orderBy().limit()``, which Spark plans as a distributed
top-k (``TakeOrderedAndProject``); ranks are numbered after the limit, on at
most k rows. Per-date rankings use a window whose group limit runs before
the shuffle.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrack.functions.ranking import global_rank
from skytrack.operators.history import daily_counts, start_date
from skytrack.settings import ALTITUDE_BANDS, DASHBOARD, Dashboard


def utc_time(moment: str | datetime) -> datetime:
    """``moment`` as an aware UTC time; one without a zone is meant in UTC.

    Times without a zone must not reach Spark: Python would read them in the
    zone of the machine that builds the plan.
    """
    time = moment if isinstance(moment, datetime) else datetime.fromisoformat(moment)
    return time.astimezone(timezone.utc) if time.tzinfo else time.replace(tzinfo=timezone.utc)


def as_timestamp(as_of: str | datetime) -> Column:
    """Evaluation time as a timestamp literal."""
    return F.lit(utc_time(as_of)).cast("timestamp")


def lookback_bounds(as_of: str | datetime, days: int = DASHBOARD.lookback_days) -> tuple[datetime, datetime]:
    """From midnight ``days`` dates before as_of's date to as_of, both inclusive."""
    end = utc_time(as_of)
    start = end.replace(hour=0, minute=0, second=0, microsecond=0) - timedelta(days=days)
    return start, end


def _within(c: str, bounds: tuple[datetime, datetime]) -> Column:
    return F.col(c).between(F.lit(bounds[0]).cast("timestamp"), F.lit(bounds[1]).cast("timestamp"))


def _busiest(counts_by_hour: DataFrame, keys: list[str]) -> DataFrame:
    """The hour with most starts per key; ties go to the lower hour."""
    return counts_by_hour.groupBy(*keys).agg(
        F.max_by("hour", F.struct(F.col("n"), -F.col("hour"))).alias("busiest_hour"),
        F.max("n").alias("starts"),
    )


def hour_counts(flights: DataFrame) -> DataFrame:
    """Flight starts per (UTC start date, hour)."""
    return flights.groupBy(start_date().alias("date"), F.hour("first_seen").alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )


def busiest_hour(flights: DataFrame, dates: DataFrame) -> DataFrame:
    """Per date of ``dates``, the hour with most starts and its count; null and 0 without flights."""
    per_date = _busiest(hour_counts(flights), ["date"])
    return dates.join(per_date, "date", "left").select(
        "date",
        F.col("busiest_hour").cast("int").alias("busiest_hour"),
        F.coalesce("starts", F.lit(0)).cast("long").alias("starts"),
    )


def daily_figures(flights: DataFrame) -> DataFrame:
    """Flights started and distinct addresses per start date."""
    return flights.groupBy(start_date().alias("date")).agg(
        F.count(F.lit(1)).alias("total_aircraft"), F.count_distinct("icao_hex").alias("unique_aircraft")
    )


def daily_anomaly_counts(anomalies: DataFrame) -> DataFrame:
    """Anomalies per UTC detection date."""
    return anomalies.groupBy(F.to_date("detected_at").alias("date")).agg(F.count(F.lit(1)).alias("anomaly_count"))


def daily_summary(flights: DataFrame, anomalies: DataFrame, dates: DataFrame) -> DataFrame:
    """Per date: flights started, distinct aircraft, busiest hour and anomalies of that date."""
    return (
        dates.join(daily_figures(flights), "date", "left")
        .join(busiest_hour(flights, dates).select("date", "busiest_hour"), "date", "left")
        .join(daily_anomaly_counts(anomalies), "date", "left")
        .select(
            "date",
            F.coalesce("total_aircraft", F.lit(0)).cast("long").alias("total_aircraft"),
            F.coalesce("unique_aircraft", F.lit(0)).cast("long").alias("unique_aircraft"),
            "busiest_hour",
            F.coalesce("anomaly_count", F.lit(0)).cast("long").alias("anomaly_count"),
        )
    )


def day_so_far(flights: DataFrame, anomalies: DataFrame, as_of: str | datetime) -> tuple[DataFrame, DataFrame]:
    """Flights and anomalies of as_of's UTC date up to as_of, inclusive."""
    end = utc_time(as_of)
    bounds = (end.replace(hour=0, minute=0, second=0, microsecond=0), end)
    return flights.where(_within("first_seen", bounds)), anomalies.where(_within("detected_at", bounds))


def status_figures(flights: DataFrame, anomalies: DataFrame, baseline: DataFrame, as_of: str | datetime) -> DataFrame:
    """One row: the day-so-far figures at as_of with the rolling baseline of its date."""
    fl, an = day_so_far(flights, anomalies, as_of)
    day = F.to_date(as_timestamp(as_of))
    figures = fl.agg(F.count(F.lit(1)).alias("flights"), F.count_distinct("icao_hex").alias("unique_aircraft"))
    busiest = _busiest(fl.groupBy(F.hour("first_seen").alias("hour")).agg(F.count(F.lit(1)).alias("n")), [])
    anomaly_total = an.agg(F.count(F.lit(1)).alias("anomalies"))
    base = baseline.where(F.col("date") == day).select("avg_daily", "days_sampled")
    one = figures.crossJoin(busiest.select("busiest_hour")).crossJoin(anomaly_total)
    return one.join(base, F.lit(True), "left").select(
        day.alias("date"),
        F.col("flights").cast("long").alias("flights"),
        F.col("unique_aircraft").cast("long").alias("unique_aircraft"),
        F.col("busiest_hour").cast("int").alias("busiest_hour"),
        F.col("anomalies").cast("long").alias("anomalies"),
        F.coalesce("avg_daily", F.lit(0.0)).alias("avg_daily"),
        F.coalesce("days_sampled", F.lit(0)).cast("long").alias("days_sampled"),
    )


def peak_day(flights: DataFrame) -> DataFrame:
    """The all-time busiest start date (ties to the earliest); one row even when empty."""
    counts = daily_counts(flights)
    return counts.agg(
        F.max_by("date", F.struct(F.col("flights"), -F.unix_date("date"))).alias("busiest_date"),
        F.coalesce(F.max("flights"), F.lit(0)).cast("long").alias("busiest_count"),
    )


def summary_stats(flights: DataFrame, anomalies: DataFrame, as_of: str | datetime, board: Dashboard = DASHBOARD) -> DataFrame:
    """One row: lookback flights, distinct aircraft and anomalies, plus the all-time peak day."""
    bounds = lookback_bounds(as_of, board.lookback_days)
    fl = flights.where(_within("first_seen", bounds)).agg(
        F.count(F.lit(1)).cast("long").alias("total_flights"), F.count_distinct("icao_hex").cast("long").alias("unique_aircraft")
    )
    an = anomalies.where(_within("detected_at", bounds)).agg(F.count(F.lit(1)).cast("long").alias("anomaly_count"))
    return fl.crossJoin(an).crossJoin(peak_day(flights))


def daily_traffic(flights: DataFrame, anomalies: DataFrame, as_of: str | datetime, board: Dashboard = DASHBOARD) -> DataFrame:
    """Flights and anomalies per date in the lookback; dates without flights are absent."""
    bounds = lookback_bounds(as_of, board.lookback_days)
    fl = daily_counts(flights.where(_within("first_seen", bounds)))
    an = daily_anomaly_counts(anomalies.where(_within("detected_at", bounds)))
    return fl.join(an, "date", "left").select(
        F.col("date").alias("day"),
        F.col("flights").cast("long").alias("flights"),
        F.coalesce("anomaly_count", F.lit(0)).cast("long").alias("anomalies"),
    )


def hourly_activity(flights: DataFrame) -> DataFrame:
    """All-time flight starts per UTC hour; always 24 rows."""
    spark = flights.sparkSession
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    counts = flights.groupBy(F.hour("first_seen").alias("hour")).agg(F.count(F.lit(1)).alias("flights"))
    return hours.join(F.broadcast(counts), "hour", "left").select(
        "hour",
        F.concat(F.lpad(F.col("hour").cast("string"), 2, "0"), F.lit(":00")).alias("label"),
        F.coalesce("flights", F.lit(0)).cast("long").alias("flights"),
    )


def activity_intensity(hourly: DataFrame) -> DataFrame:
    """Min-max scaled hourly counts; a zero span counts as one.

    ``hourly`` has 24 rows, so the unpartitioned frame is bounded.
    """
    whole = Window.partitionBy()
    lo, hi = F.min("flights").over(whole), F.max("flights").over(whole)
    span = F.when(hi - lo == 0, F.lit(1)).otherwise(hi - lo)
    return hourly.select("hour", "flights", ((F.col("flights") - lo) / span).cast("double").alias("intensity"))


def top_callsigns(flights: DataFrame, limit: int = DASHBOARD.top_callsigns) -> DataFrame:
    """Callsigns with the most flights (ties by callsign), with start range and mean altitude."""
    per = (
        flights.where(F.col("callsign").isNotNull() & (F.col("callsign") != ""))
        .groupBy("callsign")
        .agg(
            F.count(F.lit(1)).alias("appearances"),
            F.min("scan_time").alias("first_seen"),
            F.max("scan_time").alias("last_seen"),
            F.avg("altitude_ft").alias("avg_altitude"),
        )
    )
    top = per.orderBy(F.col("appearances").desc(), F.col("callsign").asc()).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("appearances").desc(), F.col("callsign").asc())).cast("int").alias("rank"),
        "callsign",
        F.col("appearances").cast("long").alias("appearances"),
        "first_seen",
        "last_seen",
        "avg_altitude",
    )


def altitude_band(alt: Column) -> Column:
    """Band number 1-7 by exclusive upper edges; null altitude gives null."""
    expr = None
    for i, (_, edge) in enumerate(ALTITUDE_BANDS, start=1):
        if edge is None:
            expr = expr.otherwise(F.lit(i))
        else:
            expr = F.when(alt < edge, F.lit(i)) if expr is None else expr.when(alt < edge, F.lit(i))
    return F.when(alt.isNotNull(), expr)


def altitude_distribution(flights: DataFrame) -> DataFrame:
    """Flights per altitude band (null altitudes left out), ascending by band."""
    labels = F.create_map(*[x for i, (label, _) in enumerate(ALTITUDE_BANDS, start=1) for x in (F.lit(i), F.lit(label))])
    counts = flights.select(altitude_band(F.col("altitude_ft")).alias("band_no")).where(F.col("band_no").isNotNull())
    return (
        counts.groupBy("band_no")
        .agg(F.count(F.lit(1)).cast("long").alias("flights"))
        .select(F.col("band_no").cast("int").alias("band_no"), labels[F.col("band_no")].alias("band"), "flights")
        .orderBy("band_no")
    )


def recent_order() -> list[Column]:
    """Newest first; ties by address, type, callsign and description, nulls first."""
    return [
        F.col("detected_at").desc(),
        F.col("icao_hex").asc_nulls_first(),
        F.col("anomaly_type").asc_nulls_first(),
        F.col("callsign").asc_nulls_first(),
        F.col("description").asc_nulls_first(),
    ]


def recent_anomalies(anomalies: DataFrame, as_of: str | datetime, board: Dashboard = DASHBOARD) -> DataFrame:
    """The newest ``recent_cap`` anomalies of the lookback, ranked from 1."""
    bounds = lookback_bounds(as_of, board.lookback_days)
    cols = ["icao_hex", "callsign", "anomaly_type", "description", "detected_at", "altitude_ft"]
    top = anomalies.where(_within("detected_at", bounds)).select(*cols).orderBy(*recent_order()).limit(board.recent_cap)
    return top.select(F.row_number().over(Window.orderBy(*recent_order())).cast("int").alias("rank"), *cols)


def anomaly_rate(anomalies: DataFrame, as_of: str | datetime, board: Dashboard = DASHBOARD) -> DataFrame:
    """One row: anomalies in the lookback, per-day rate over the lookback days, and the high flag."""
    bounds = lookback_bounds(as_of, board.lookback_days)
    total = anomalies.where(_within("detected_at", bounds)).agg(F.count(F.lit(1)).cast("long").alias("total"))
    per_day = F.col("total") / F.lit(float(board.lookback_days))
    return total.select("total", per_day.alias("per_day"), (per_day > board.high_rate_per_day).alias("high"))


def anomaly_types(recent: DataFrame) -> DataFrame:
    """Distinct non-empty types among already capped recent rows, ranked by type."""
    types = recent.where(F.col("anomaly_type").isNotNull() & (F.col("anomaly_type") != "")).select("anomaly_type").distinct()
    return types.select(F.row_number().over(Window.orderBy("anomaly_type")).cast("int").alias("rank"), "anomaly_type")


def sort_and_page(rows: DataFrame, column: str, descending: bool = True, page: int = 1, size: int = DASHBOARD.page_size, numeric: bool = True, tie: str = "rank") -> DataFrame:
    """One page of a stable sort: numbers with null as 0, text lower-cased.

    Stability comes from ``tie`` (the input's own order) as the last key.
    """
    key = F.coalesce(F.col(column), F.lit(0)) if numeric else F.lower(F.coalesce(F.col(column).cast("string"), F.lit("")))
    key = key.desc() if descending else key.asc()
    order = Window.orderBy(key, F.col(tie).asc())
    first = (page - 1) * size + 1
    last = page * size
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    paged = rows.select("*", F.row_number().over(order).cast("int").alias("pos")).where(F.col("pos").between(first, last))
    return paged.crossJoin(total).select(
        "pos",
        tie,
        column,
        F.lit(first).cast("int").alias("from_row"),
        F.least(F.lit(last), F.col("total")).cast("int").alias("to_row"),
        F.col("total").cast("long").alias("total"),
        F.greatest(F.lit(1), F.ceil(F.col("total") / size)).cast("int").alias("pages"),
    )


def first_flight_per_aircraft(flights: DataFrame) -> DataFrame:
    """Per start date and address, the fields of the earliest flight (a grouped ``min_by``)."""
    fields = ["first_seen", "callsign", "altitude_ft", "speed_kts", "heading_deg", "lat", "lon"]
    return (
        flights.groupBy(start_date().alias("date"), "icao_hex")
        .agg(F.min_by(F.struct(*fields), "first_seen").alias("f"))
        .select("date", "icao_hex", *[F.col(f"f.{c}").alias(c) for c in fields])
    )


def flights_on_date(flights: DataFrame, date: str) -> DataFrame:
    """Flights that started on the date, ranked by start then address.

    The filter is on ``first_seen`` bounds, so it prunes partitions and
    pushes into a scan of a stored flight table.
    """
    day = utc_time(date)
    bounds = F.col("first_seen") >= F.lit(day).cast("timestamp")
    bounds &= F.col("first_seen") < F.lit(day + timedelta(days=1)).cast("timestamp")
    cols = ["icao_hex", "first_seen", "last_seen", "callsign", "altitude_ft", "speed_kts", "heading_deg", "lat", "lon"]
    return global_rank(flights.where(bounds).select(*cols), [F.col("first_seen"), F.col("icao_hex")])


def anomalies_on_date(anomalies: DataFrame, date: str) -> DataFrame:
    """Anomalies detected on the date, ranked by time then id with a distributed rank."""
    day = utc_time(date)
    bounds = F.col("detected_at") >= F.lit(day).cast("timestamp")
    bounds &= F.col("detected_at") < F.lit(day + timedelta(days=1)).cast("timestamp")
    cols = ["anomaly_id", "icao_hex", "callsign", "anomaly_type", "description", "detected_at", "altitude_ft"]
    ranked = global_rank(anomalies.where(bounds).select(*cols), [F.col("detected_at"), F.col("anomaly_id")])
    return ranked.select("anomaly_id", "rank", *cols[1:])


def callsign_history(flights: DataFrame, callsign: str, as_of: str | datetime, days: int = 7) -> DataFrame:
    """Flights of one exact callsign that started in the ``days`` x 24 h before as_of."""
    end = utc_time(as_of)
    bounds = (end - timedelta(days=days), end)
    hits = flights.where((F.col("callsign") == callsign) & _within("scan_time", bounds))
    ranked = global_rank(
        hits.select("icao_hex", "first_seen", "last_seen", "altitude_ft", "scan_time"),
        [F.col("scan_time").desc(), F.col("icao_hex").asc()],
    )
    return ranked.select("rank", "icao_hex", "first_seen", "last_seen", "altitude_ft")


def table_search(anomalies: DataFrame, q: str = "", anomaly_type: str = "") -> DataFrame:
    """Rows whose displayed text contains ``q`` (any case) and whose type is ``anomaly_type``.

    Blank ``q`` or ``anomaly_type`` match every row.
    """
    needle = q.strip().lower()
    cond = F.lit(True)
    if needle:
        haystack = F.lower(F.concat_ws("", *[F.coalesce(F.col(c), F.lit("")) for c in ("icao_hex", "callsign", "anomaly_type", "description")]))
        cond = haystack.contains(needle)
    if anomaly_type.strip():
        cond = cond & (F.col("anomaly_type") == anomaly_type)
    return anomalies.where(cond)


def severity(anomaly_type: Column) -> Column:
    """danger, warn or info from substrings of the lower-cased type."""
    t = F.lower(F.coalesce(anomaly_type, F.lit("")))
    return (
        F.when(t.contains("military") | t.contains("restricted"), F.lit("danger"))
        .when(t.contains("unusual") | t.contains("low"), F.lit("warn"))
        .otherwise(F.lit("info"))
    )


def anomaly_severity(anomalies: DataFrame) -> DataFrame:
    """Each anomaly with its severity grade."""
    return anomalies.select("anomaly_id", "anomaly_type", severity(F.col("anomaly_type")).alias("severity"))


def glossary_lookup(anomalies: DataFrame, glossary: DataFrame, key: str = "anomaly_id") -> DataFrame:
    """Each anomaly with its type's definition, '' for types not in the glossary."""
    defs = glossary.select("anomaly_type", "definition")
    joined = anomalies.join(defs, "anomaly_type", "left")
    return joined.select(key, "anomaly_type", F.coalesce("definition", F.lit("")).alias("definition"))


def latest_daily_anomalies(anomalies: DataFrame, keep: int = 5, cut: int = 80) -> DataFrame:
    """Per date the ``keep`` latest anomalies, oldest first, descriptions cut to ``cut`` characters."""
    dated = anomalies.withColumn("date", F.to_date("detected_at"))
    latest = dated.withColumn(
        "_n", F.row_number().over(Window.partitionBy("date").orderBy(F.col("detected_at").desc(), F.col("anomaly_id").desc()))
    ).where(F.col("_n") <= keep)
    return latest.select(
        "date",
        F.row_number().over(Window.partitionBy("date").orderBy("detected_at", "anomaly_id")).cast("int").alias("rank"),
        "anomaly_id",
        "detected_at",
        "anomaly_type",
        F.substring("description", 1, cut).alias("description"),
    )
