"""Flights: contacts of one address grouped on a two-hour gap.

Plan, chosen for skew and scale:

1. Contacts are reduced to one *point* per (address, scan time) with a
   two-phase aggregate. Its map-side partial aggregation collapses a
   transponder that repeats many times per scan, so no address carries more
   rows than there are scans.
2. Points and the stored flights that may still be open are unioned and
   sessionized with one window per address: a row opens a flight when the
   running maximum of earlier ends lies more than the gap before its start
   (a gap of exactly two hours stays in the flight). A stored flight is an
   interval ``[first_seen, last_seen]``; merging intervals gives the same
   flights as merging the points they were made of. Flights from history come
   first: they were there before any contact, so a contact that is older than
   the latest of them joins that one and keeps its start.
3. Rows of a flight follow each other in that order, so running values over it
   are the flight's own at its last row (``build_flights``). One sort serves all
   windows, and no further shuffle or grouping is needed.

A flight table that takes in contacts batch by batch also has to place late
ones. There each attribute carries a *value key* ``(rank, time, report id)``: stored
values rank 0 and lose to any contact value (rank 1), and among contacts the
latest non-null one wins. Keeping the key with the value lets a flight table
be merged with further contacts later (streaming, late data) and still give
the same flights as one pass over every contact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skytrack.settings import SESSION_GAP_SECONDS

FIELDS = ("callsign", "altitude_ft", "speed_kts", "heading_deg", "lat", "lon")
FLIGHT_COLUMNS = ("icao_hex", "first_seen", "last_seen", "scan_time", "session_id") + FIELDS
KEY_COLUMNS = tuple(f"{f}_key" for f in FIELDS)
# A flight with its merge keys: what a flight table needs to absorb more contacts.
STATE_COLUMNS = FLIGHT_COLUMNS + ("session_key", "pinned") + KEY_COLUMNS


def _key(rank: int, time: Column, report: Column) -> Column:
    return F.struct(F.lit(rank).alias("rank"), time.alias("time"), report.cast("long").alias("report"))


def contact_points(contacts: DataFrame, count_contacts: bool = False) -> DataFrame:
    """One point per address and scan time from normalized contacts.

    Exact re-delivered copies of a report may still be present: every value
    taken here is a minimum or maximum by report id, which copies cannot
    change, so no separate de-duplication shuffle is needed. The optional
    contact count counts rows, so it needs one row per report.
    """
    last_report = {f: F.max(F.when(F.col(f).isNotNull(), F.col("report_id"))).alias(f"{f}_report") for f in FIELDS}
    latest = [F.max_by(f, F.when(F.col(f).isNotNull(), F.col("report_id"))).alias(f) for f in FIELDS]
    count = F.count(F.lit(1)) if count_contacts else F.lit(0).cast("long")
    grouped = contacts.groupBy("icao_hex", "scan_time").agg(
        count.alias("contacts"),
        F.min_by("session_id", "report_id").alias("session_id"),
        F.min("report_id").alias("first_report"),
        *latest,
        *last_report.values(),
    )
    return grouped.select(
        "icao_hex",
        F.col("scan_time").alias("start"),
        F.col("scan_time").alias("end"),
        F.lit(False).alias("pinned"),
        "contacts",
        "session_id",
        _key(1, F.col("scan_time"), F.col("first_report")).alias("session_key"),
        *FIELDS,
        *[
            F.when(F.col(f"{f}_report").isNotNull(), _key(1, F.col("scan_time"), F.col(f"{f}_report"))).alias(f"{f}_key")
            for f in FIELDS
        ],
    )


def stored_points(stored: DataFrame) -> DataFrame:
    """Stored flights as pinned intervals whose values rank below any contact."""
    return stored.select(
        "icao_hex",
        F.col("first_seen").alias("start"),
        F.col("last_seen").alias("end"),
        F.lit(True).alias("pinned"),
        F.lit(0).cast("long").alias("contacts"),
        "session_id",
        _key(0, F.col("first_seen"), F.lit(None)).alias("session_key"),
        *FIELDS,
        *[F.when(F.col(f).isNotNull(), _key(0, F.col("first_seen"), F.lit(None))).alias(f"{f}_key") for f in FIELDS],
    )


def state_points(state: DataFrame) -> DataFrame:
    """Flights of a flight table (with merge keys) as intervals."""
    return state.select(
        "icao_hex",
        F.col("first_seen").alias("start"),
        F.col("last_seen").alias("end"),
        "pinned",
        F.lit(0).cast("long").alias("contacts"),
        "session_id",
        "session_key",
        *FIELDS,
        *KEY_COLUMNS,
    )


def number_flights(points: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, ties: tuple[str, ...] = ("session_key",)) -> DataFrame:
    """Add ``opens`` and ``flight_no`` (running count of openings per address).

    Points of equal time are taken in the order of ``ties``.
    """
    order = _flight_order(*ties)
    place = F.when(F.col("pinned"), F.col("end")).otherwise(F.col("start"))
    placed = points.withColumns({"_heard": ~F.col("pinned"), "_place": place})
    prev_end = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.col("pinned") | prev_end.isNull() | (F.unix_micros("start") - F.unix_micros(prev_end) > gap_seconds * 1_000_000)
    return placed.withColumn("opens", opens).withColumn(
        "flight_no", F.sum(F.col("opens").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    )


def _flight_order(*ties: str) -> WindowSpec:
    """An address's stored flights by their end, then its contacts by time.

    It names columns only: with an expression in it, Spark would sort anew for every window.
    """
    return Window.partitionBy("icao_hex").orderBy("_heard", "_place", "start", *ties)


def build_flights(points: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Flights from stored flights and one point per address and scan time, without merge keys.

    With no two points of a time, the latest value is the last one in order.
    """
    order = _flight_order()
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    no = F.col("flight_no")
    slim = points.select("icao_hex", "start", "end", "pinned", "contacts", "session_id", *FIELDS)
    numbered = number_flights(slim, gap_seconds, ties=()).withColumn("_total", F.sum("contacts").over(so_far))
    opening = F.struct("start", "session_id", "pinned", (F.col("_total") - F.col("contacts")).alias("before"))
    latest = {f: F.last(F.when(F.col(f).isNotNull(), F.struct(no, f)), ignorenulls=True).over(so_far) for f in FIELDS}
    last = numbered.select(
        "icao_hex", no, "_total",
        F.last(F.when(F.col("opens"), opening), ignorenulls=True).over(so_far).alias("_opening"),
        F.max(F.struct(no, "end")).over(so_far).alias("_latest"),
        *[value.alias(f"_{f}") for f, value in latest.items()],
        F.lead("opens", 1, True).over(order).alias("_closes"),
    ).where("_closes")
    return last.select(
        "icao_hex",
        F.col("_opening.start").alias("first_seen"),
        F.col("_latest.end").alias("last_seen"),
        F.col("_opening.start").alias("scan_time"),
        "_opening.session_id",
        "_opening.pinned",
        (F.col("_total") - F.col("_opening.before")).alias("contacts"),
        *[F.when(F.col(f"_{f}.flight_no") == no, F.col(f"_{f}.{f}")).alias(f) for f in FIELDS],
    )


def _flight_start() -> Column:
    """A flight's start: the stored one, else that of its first contact."""
    return F.coalesce(F.min(F.when(F.col("pinned"), F.col("start"))), F.min("start"))


def collapse(numbered: DataFrame) -> DataFrame:
    """One row per flight with its values, merge keys and contact count."""
    return numbered.groupBy("icao_hex", "flight_no").agg(
        _flight_start().alias("first_seen"),
        F.max("end").alias("last_seen"),
        F.min_by("session_id", "session_key").alias("session_id"),
        F.min("session_key").alias("session_key"),
        F.bool_or("pinned").alias("pinned"),
        F.sum("contacts").alias("contacts"),
        *[F.max_by(f, F.col(f"{f}_key")).alias(f) for f in FIELDS],
        *[F.max(f"{f}_key").alias(f"{f}_key") for f in FIELDS],
    ).withColumn("scan_time", F.col("first_seen"))


def sessionize_flights(contacts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Flights from normalized contacts (one row per report), with the number of contacts in each."""
    flights = build_flights(contact_points(contacts, count_contacts=True), gap_seconds)
    return flights.select("icao_hex", "first_seen", "last_seen", "scan_time", "session_id", "contacts", *FIELDS)


def _split_stored(stored: DataFrame, contacts: DataFrame, gap_seconds: int) -> tuple[DataFrame, DataFrame]:
    """(stored flights new contacts may extend, stored flights they cannot reach).

    The bound is a scalar subquery, so the split stays lazy and the history is
    read with a plain filter; only the few open flights take part in the
    shuffle.
    """
    earliest = contacts.select(F.min("scan_time").alias("t")).scalar()
    since = F.timestamp_add("SECOND", F.lit(-gap_seconds), earliest)
    reachable = F.coalesce(F.col("last_seen") >= since, F.lit(False))
    return stored.where(reachable), stored.where(~reachable)


def merged_flights(stored: DataFrame, contacts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Stored flights merged with normalized contacts; ``is_new`` marks flights not stored before."""
    candidates, settled = _split_stored(stored, contacts, gap_seconds)
    merged = build_flights(contact_points(contacts).unionByName(stored_points(candidates)), gap_seconds)
    kept = settled.select(*[F.col("first_seen").alias(c) if c == "scan_time" else F.col(c) for c in FLIGHT_COLUMNS], F.lit(False).alias("is_new"))
    return merged.select(*FLIGHT_COLUMNS, (~F.col("pinned")).alias("is_new")).unionByName(kept)


def flight_upsert(stored: DataFrame, contacts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Stored flights merged with new contacts; ``is_new`` marks flights not stored before."""
    return merged_flights(stored, contacts, gap_seconds)


def match_open_flight(stored: DataFrame, contacts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """For each contact, the first_seen of its flight and whether it opened it."""
    candidates, _ = _split_stored(stored, contacts, gap_seconds)
    points = contact_points(contacts).unionByName(stored_points(candidates))
    numbered = number_flights(points, gap_seconds)
    per_flight = Window.partitionBy("icao_hex", "flight_no")
    groups = (
        numbered.withColumn("flight_first_seen", F.coalesce(F.min(F.when(F.col("pinned"), F.col("start"))).over(per_flight), F.min("start").over(per_flight)))
        .where(~F.col("pinned"))
        .select(
            "icao_hex",
            F.col("start").alias("scan_time"),
            "flight_first_seen",
            F.col("opens").alias("group_opens"),
            F.col("session_key.report").alias("first_report"),
        )
    )
    return contacts.select("report_id", "icao_hex", "scan_time").join(groups, ["icao_hex", "scan_time"]).select(
        "report_id",
        "icao_hex",
        "flight_first_seen",
        (F.col("group_opens") & (F.col("report_id") == F.col("first_report"))).alias("opens"),
    )


def merge_into_state(state: DataFrame, contacts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of normalized contacts into a flight table with merge keys.

    Returns ``(replaced, merged)``: the state flights the batch reaches and the
    flights that take their place. Only flights of the batch's addresses whose
    interval lies within the gap of the batch's time span take part, and those
    from history that ended later, so a batch costs what it touches, not what
    the table holds. Merging the same
    contacts twice gives the same flights.
    """
    points = contact_points(contacts)
    # Taken from the contacts, each address's time span is summed up before the shuffle.
    reach = contacts.groupBy("icao_hex").agg(
        F.timestamp_add("SECOND", F.lit(-gap_seconds), F.min("scan_time")).alias("_lo"),
        F.timestamp_add("SECOND", F.lit(gap_seconds), F.max("scan_time")).alias("_hi"),
    )
    replaced = (
        state.join(reach, "icao_hex")
        .where((F.col("last_seen") >= F.col("_lo")) & (F.col("pinned") | (F.col("first_seen") <= F.col("_hi"))))
        .select(*state.columns)
    )
    merged = collapse(number_flights(points.unionByName(state_points(replaced)), gap_seconds))
    return replaced, merged.select(*STATE_COLUMNS)


def initial_state(stored: DataFrame) -> DataFrame:
    """A flight table with merge keys, started from stored flights."""
    return stored_points(stored).select(
        "icao_hex",
        F.col("start").alias("first_seen"),
        F.col("end").alias("last_seen"),
        F.col("start").alias("scan_time"),
        "session_id",
        *FIELDS,
        "session_key",
        "pinned",
        *KEY_COLUMNS,
    ).select(*STATE_COLUMNS)


def callsign_spans(flights: DataFrame, contacts: DataFrame, before: DataFrame) -> DataFrame:
    """From when to when each flight had which callsign: (icao_hex, first_seen, callsign, valid_from, valid_to).

    ``flights`` are those that normalized ``contacts``, taken in time order, were
    merged into; ``before`` has their callsigns as they stood without these
    contacts. A span holds from ``valid_from`` on and ends before ``valid_to``,
    which is null for the last one. Times without a callsign have no span.
    """
    known = before.select("icao_hex", "first_seen", "callsign")
    starts = flights.select("icao_hex", "first_seen").join(known, ["icao_hex", "first_seen"], "left").select(
        "icao_hex", F.col("first_seen").alias("valid_from"), F.lit(0).alias("kind"), "first_seen", "callsign"
    )
    heard = contact_points(contacts).where(F.col("callsign").isNotNull()).select(
        "icao_hex", F.col("start").alias("valid_from"), F.lit(1).alias("kind"), F.lit(None).cast("timestamp").alias("first_seen"), "callsign"
    )
    order = Window.partitionBy("icao_hex").orderBy("valid_from", "kind")
    changes = starts.unionByName(heard).select(
        "icao_hex", "valid_from", "kind", "callsign",
        F.last("first_seen", ignorenulls=True).over(order).alias("first_seen"), F.lag("callsign").over(order).alias("_previous"),
    ).where((F.col("kind") == 0) | ~F.col("callsign").eqNullSafe(F.col("_previous")))
    ends = F.when(F.lead("kind").over(order) == 1, F.lead("valid_from").over(order))
    return changes.withColumn("valid_to", ends).where(
        F.col("callsign").isNotNull() & F.col("first_seen").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))
    ).select("icao_hex", "first_seen", "callsign", "valid_from", "valid_to")


def flight_changes(replaced: DataFrame, merged: DataFrame) -> DataFrame:
    """What a merge changed: new or changed flights with their values, and flights that no longer exist.

    The latter have ``removed`` set and nothing but their address and start.
    """
    columns = ["icao_hex", "first_seen", "last_seen", "session_id", *FIELDS]
    key = ["icao_hex", "first_seen"]
    changed = merged.select(columns).subtract(replaced.select(columns)).select(F.lit(False).alias("removed"), *columns)
    gone = replaced.select(columns).join(merged.select(key), key, "left_anti")
    values = [F.lit(None).cast(kind).alias(name) for name, kind in replaced.select(columns[2:]).dtypes]
    return changed.unionByName(gone.select(F.lit(True).alias("removed"), *key, *values))
