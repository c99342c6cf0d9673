"""Flight merging: batch splits, replays, late rows and the stream agree with one pass."""

import os
import random
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from skytrack import schemas

from skytrack.operators import flights as fl
from skytrack.plans.workspace import Workspace
from skytrack.sources.store import FlightStore

COLUMNS = list(fl.FLIGHT_COLUMNS)


def rows(df):
    return sorted(tuple(r) for r in df.select(*COLUMNS).collect())


def test_batches_and_replay_give_one_pass_flights(spark, sample_dir):
    ws = Workspace(spark, sample_dir)
    want = rows(ws.flights)
    store = FlightStore(spark, tempfile.mkdtemp(prefix="flights-"), ws.gap_seconds)
    store.initialize(ws.t.flight_log)
    contacts = ws.contacts.withColumn("_part", F.pmod(F.xxhash64("report_id"), F.lit(3)))
    # Batches cut across time, so later batches carry late rows for earlier flights.
    for part in range(3):
        store.merge(contacts.where(F.col("_part") == part).drop("_part"))
    store.merge(contacts.where(F.col("_part") == 1).drop("_part"))  # replay one batch
    assert rows(store.flights()) == want


def walked_flights(stored, contacts, gap=timedelta(hours=2)):
    """Flights and matches from taking contacts one by one; a contact joins its address's latest flight."""
    flights = [dict(f) for f in stored]
    matches = {}
    for c in sorted(contacts, key=lambda c: (c["scan_time"], c["report_id"])):
        own = [f for f in flights if f["icao_hex"] == c["icao_hex"]]
        flight = max(own, key=lambda f: (f["last_seen"], f["first_seen"]), default=None)
        opens = flight is None or c["scan_time"] - flight["last_seen"] > gap
        if opens:
            flight = {"icao_hex": c["icao_hex"], "first_seen": c["scan_time"], "last_seen": c["scan_time"], "session_id": c["session_id"], "callsign": None}
            flights.append(flight)
        flight["last_seen"] = max(flight["last_seen"], c["scan_time"])
        flight["callsign"] = flight["callsign"] if c["callsign"] is None else c["callsign"]
        matches[c["report_id"]] = (flight["first_seen"], opens)
    return flights, matches


def test_contacts_older_than_stored_flights_join_the_latest(spark):
    draw, start = random.Random(11), datetime(2026, 3, 1)
    at = lambda: start + timedelta(minutes=30 * draw.randrange(96))
    stored, contacts = [], []
    for address in (f"A{i:05d}" for i in range(40)):
        for _ in range(draw.randrange(3)):
            first = at()
            stored.append({"icao_hex": address, "first_seen": first, "last_seen": first + timedelta(minutes=draw.randrange(200)), "session_id": "old", "callsign": "OLD"})
        for _ in range(draw.randrange(12)):
            contacts.append({"icao_hex": address, "scan_time": at(), "session_id": f"s{len(contacts)}", "callsign": draw.choice([None, "", "NEW1", "NEW2"]), "report_id": len(contacts), "received_at": start})
    stored = list({(f["icao_hex"], f["first_seen"]): f for f in stored}.values())
    flights, matches = walked_flights(stored, contacts)
    blank = lambda row, schema: tuple(row.get(n) for n in schema.names)
    history = spark.createDataFrame([blank({**f, "scan_time": f["first_seen"], "flight_id": i}, schemas.FLIGHT_LOG) for i, f in enumerate(stored)], schemas.FLIGHT_LOG)
    heard = spark.createDataFrame([blank(c, schemas.CONTACT_REPORTS) for c in contacts], schemas.CONTACT_REPORTS)
    names = ["icao_hex", "first_seen", "last_seen", "session_id", "callsign"]
    want = sorted(tuple(str(f[n]) for n in names) for f in flights)
    told = lambda df: sorted(tuple(str(v) for v in r) for r in df.select(names).collect())
    assert told(fl.flight_upsert(history, heard)) == want
    assert {r.report_id: (r.flight_first_seen, r.opens) for r in fl.match_open_flight(history, heard).collect()} == matches
    store = FlightStore(spark, tempfile.mkdtemp(prefix="flights-"), 7200)
    store.initialize(history)
    for part in (2, 0, 1, 0):
        store.merge(heard.where(F.col("report_id") % 3 == part))
    assert told(store.flights()) == want


def test_match_open_flight_agrees_with_flights(spark, sample_dir):
    ws = Workspace(spark, sample_dir)
    matched = fl.match_open_flight(ws.t.flight_log, ws.contacts)
    assert matched.count() == ws.contacts.count()
    starts = ws.flights.select("icao_hex", F.col("first_seen").alias("flight_first_seen"))
    assert matched.join(starts, ["icao_hex", "flight_first_seen"], "left_anti").count() == 0
    new = ws.flights.where("is_new").count()
    assert matched.where("opens").count() == new


def test_closed_flight_stream_emits_exactly_the_finished_flights(spark, sample_dir):
    from datetime import timedelta

    from skytrack.plans import reports
    from skytrack.streaming.closed_flights import CLOSED_FLIGHT_COLUMNS, stream_closed_flights

    got = sorted(tuple(r) for r in stream_closed_flights(spark, sample_dir, watermark="30 minutes").select(*CLOSED_FLIGHT_COLUMNS).collect())
    batch = reports.sessionize_flights(spark, sample_dir).select(*CLOSED_FLIGHT_COLUMNS)
    latest = batch.agg(F.max("last_seen")).first()[0]
    watermark = latest - timedelta(minutes=30)
    finished = batch.where(F.col("last_seen") + F.expr("INTERVAL 2 HOURS") < F.lit(watermark))
    assert got == sorted(tuple(r) for r in finished.collect())
