"""How far each flight's altitude and speed lie from all other traffic.

The distance to the k-th nearest other flight is exact, yet no flight is
compared with all others:

1. Flights of equal values become one *point* with a count.
2. Points are dealt into strips of similar altitude, and each strip into
   *tiles* of similar speed. A tile holds ``2**TILE_BITS`` points at most,
   however crowded its part of the plane is.
3. Each point is compared with those of its own tile. The k-th neighbour there
   is at least as far away as the k-th of all.
4. Only points with another tile within that distance are searched for there too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.runtime import staged

NEIGHBOURS = 10
TILE_BITS = 10


def unusual_flights(flights: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Flights with altitude and speed, and their distance to the ``neighbours``-th nearest other one.

    Both values count in standard deviations, so units don't matter; 0 stands for
    a missing value. Flights of equal values are neighbours at distance 0. The
    score is null where there are too few other flights.
    """
    measured = flights.where("altitude_ft != 0 and speed_kts != 0 and not isnan(speed_kts)").select(
        "icao_hex", "first_seen", "altitude_ft", "speed_kts"
    )
    values = ["altitude_ft", "speed_kts"]
    spread = measured.agg(
        F.count(F.lit(1)).alias("flights"), *[f(v).alias(f"{f.__name__}_{v}") for v in values for f in (F.min, F.max, F.stddev_pop)]
    ).first()

    def scaled(v: str):
        low, high, deviation = (spread[f"{f}_{v}"] for f in ("min", "max", "stddev_pop"))
        return (F.col(v) - F.lit(low)) / F.lit(deviation) if low != high else F.lit(0.0)

    points = measured.groupBy(*values).agg(F.count(F.lit(1)).alias("n"))
    points = points.select(*values, "n", scaled(values[0]).alias("x"), scaled(values[1]).alias("y"))
    strips = max(1, round((spread["flights"] / 2**TILE_BITS) ** 0.5))
    # The ids count up within a strip, so those of a tile differ in their last bits only.
    tile = F.shiftright(F.monotonically_increasing_id(), TILE_BITS)
    tiled = points.repartitionByRange(strips, "x", "y").sortWithinPartitions("y", "x").withColumn("tile", tile).transform(staged)
    # One row for each thousand points or so.
    boxes = tiled.groupBy("tile").agg(F.min("x"), F.max("x"), F.min("y"), F.max("y"), F.sum("n")).toPandas().to_numpy(dtype=float)

    kinds = ", ".join(f"{name} {kind}" for name, kind in measured.select(*values).dtypes)
    near = "near array<double>, held array<long>"
    own = tiled.groupBy("tile").applyInPandas(
        lambda tile: _search_own_tile(tile, boxes, neighbours), f"{kinds}, x double, y double, reach double, {near}, others array<long>"
    ).transform(staged)
    alone = F.size("others") == 0
    asking = own.where(~alone).select(*values, "x", "y", "reach", F.explode("others").alias("tile"))
    found = asking.groupBy("tile").cogroup(tiled.groupBy("tile")).applyInPandas(
        lambda asked, tile: _search_other_tile(asked, tile, neighbours), f"{kinds}, {near}"
    )
    merged = own.where(~alone).select(*values, "near", "held").unionByName(found).groupBy(*values).agg(
        F.array_sort(F.flatten(F.collect_list(F.arrays_zip("near", "held")))).alias("all")
    )
    # The point itself is the nearest one and counts as one flight more.
    start = F.struct(F.lit(0).cast("long").alias("reached"), F.lit(None).cast("double").alias("score"))
    step = lambda so_far, point: F.struct(
        (so_far["reached"] + point["held"]).alias("reached"),
        F.when((so_far["reached"] <= neighbours) & (so_far["reached"] + point["held"] > neighbours), point["near"]).otherwise(so_far["score"]).alias("score"),
    )
    scores = merged.select(*values, F.aggregate("all", start, step, lambda last: last["score"]).alias("score"))
    scores = own.where(alone).select(*values, F.when(F.col("reach") < float("inf"), F.col("reach")).alias("score")).unionByName(scores)
    return measured.join(scores, values, "left").select("icao_hex", "first_seen", *values, "score")


def _nearest(asked: pd.DataFrame, tile: pd.DataFrame, neighbours: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Some rows of ``asked`` at a time: which, and the distances and counts of their nearest points in ``tile``, in order.

    As each point stands for a flight at least, ``neighbours`` and the point itself are enough.
    """
    x, y, n = (tile[c].to_numpy() for c in ("x", "y", "n"))
    for begin in range(0, len(asked), 256):
        some = slice(begin, begin + 256)
        distance = np.sqrt((asked["x"].to_numpy()[some, None] - x) ** 2 + (asked["y"].to_numpy()[some, None] - y) ** 2)
        if len(tile) > neighbours + 1:
            at = np.argpartition(distance, neighbours, axis=1)[:, : neighbours + 1]
            distance = np.take_along_axis(distance, at, axis=1)
        else:
            at = np.broadcast_to(np.arange(len(tile)), distance.shape)
        order = np.argsort(distance, axis=1)
        yield some, np.take_along_axis(distance, order, axis=1), n[np.take_along_axis(at, order, axis=1)]


def _search_own_tile(tile: pd.DataFrame, boxes: np.ndarray, neighbours: int) -> pd.DataFrame:
    """Each point's nearest ones in its tile, how far its k-th neighbour can be, and the other tiles within that distance.

    ``boxes`` has each tile's number, its bounds and the number of its flights.
    """
    reaches, near, held, others = [], [], [], []
    boxes = boxes[boxes[:, 0] != tile["tile"].iloc[0]]
    full = boxes[boxes[:, 5] > neighbours]
    for some, distance, n in _nearest(tile, tile, neighbours):
        x, y = tile["x"].to_numpy()[some, None], tile["y"].to_numpy()[some, None]
        enough = n.cumsum(axis=1) > neighbours
        reach = np.where(enough.any(axis=1), distance[np.arange(len(distance)), enough.argmax(axis=1)], np.inf)
        if np.isinf(reach).any() and len(full):
            # Too few flights here: any tile with enough of them has the k-th neighbour no farther away than its farthest corner.
            corner = np.hypot(np.maximum(abs(x - full[:, 1]), abs(x - full[:, 2])), np.maximum(abs(y - full[:, 3]), abs(y - full[:, 4])))
            reach = np.minimum(reach, np.where(np.isinf(reach), corner.min(axis=1) * (1 + 1e-9) + 1e-300, np.inf))
        # Tiles out of reach of all these points are left out first.
        most = reach.max()
        close = boxes[(boxes[:, 1] <= x.max() + most) & (boxes[:, 2] >= x.min() - most) & (boxes[:, 3] <= y.max() + most) & (boxes[:, 4] >= y.min() - most)]
        aside = np.maximum(np.maximum(close[:, 1] - x, x - close[:, 2]), 0)
        above = np.maximum(np.maximum(close[:, 3] - y, y - close[:, 4]), 0)
        within = np.sqrt(aside**2 + above**2) < reach[:, None]
        reaches.append(reach)
        for row, asks in enumerate(within):
            others.append(close[asks, 0].astype("int64"))
            near.append(distance[row] if asks.any() else distance[row, :0])
            held.append(n[row] if asks.any() else n[row, :0])
    lists = {name: pd.Series(each, dtype=object) for name, each in (("near", near), ("held", held), ("others", others))}
    return tile.drop(columns=["n", "tile"]).reset_index(drop=True).assign(reach=np.concatenate(reaches), **lists)


def _search_other_tile(asked: pd.DataFrame, tile: pd.DataFrame, neighbours: int) -> pd.DataFrame:
    """For each point that asks, the nearest points of ``tile`` within its reach, if there are any."""
    rows, near, held = [], [], []
    for some, distance, n in _nearest(asked, tile, neighbours) if len(asked) else ():
        closer = distance < asked["reach"].to_numpy()[some, None]
        for row in np.flatnonzero(closer.any(axis=1)):
            rows.append(some.start + row)
            near.append(distance[row, closer[row]])
            held.append(n[row, closer[row]])
    lists = {name: pd.Series(each, dtype=object) for name, each in (("near", near), ("held", held))}
    return asked.iloc[rows].drop(columns=["x", "y", "reach", "tile"]).reset_index(drop=True).assign(**lists)
