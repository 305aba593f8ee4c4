"""Laps and drivers compared with each other: braking points, driven lines, laps to learn from and pace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laptrace.config import DEFAULT_CORNERS, DEFAULT_THRESHOLDS, MS_TO_KMH, PEDAL_MAX
from laptrace.operators.lapframes import LAP_KEYS, ROWS_PER_CHUNK
from laptrace.operators.traces import unbroken_runs
from laptrace.operators.valleys import valley_positions

GRID_STEPS = 200


def braking_zones(samples: DataFrame, corners: DataFrame, rows_per_block: int = ROWS_PER_CHUNK) -> DataFrame:
    """Every unbroken run of braking rows of a lap, with the corner that it is for.

    ``samples`` has ``pos`` and ``lap_dist_m``; ``corners`` lists each
    session's corner places.  The corner of a zone is the first one that ends
    beyond the zone's start.
    """
    row = F.struct("pos", "sample_idx", "ts", "lap_dist_m", "speed").alias("row")
    braking = samples.filter(F.col("brake") / PEDAL_MAX > DEFAULT_THRESHOLDS.braking).select(*LAP_KEYS, row, "brake")
    zones = unbroken_runs(braking, LAP_KEYS, ["brake"], rows_per_block)
    places = corners.groupBy("session_id").agg(F.collect_list(F.struct("end_m", "corner_id")).alias("places"))
    ahead = F.filter("places", lambda c: c["end_m"] > F.col("first.lap_dist_m"))
    return zones.join(places, "session_id", "left").select(
        *LAP_KEYS,
        F.col("first.sample_idx").alias("first_sample_idx"),
        "rows",
        F.col("first.lap_dist_m").alias("start_m"),
        F.col("last.lap_dist_m").alias("end_m"),
        ((F.unix_micros("last.ts") - F.unix_micros("first.ts")) / 1e6).alias("duration_s"),
        (F.col("first.speed") * MS_TO_KMH).alias("entry_speed_kmh"),
        (F.col("last.speed") * MS_TO_KMH).alias("exit_speed_kmh"),
        (F.col("brake") / PEDAL_MAX * 100).alias("peak_brake_pct"),
        F.array_min(ahead)["corner_id"].alias("corner_id"),
    )


def line_offsets(points: DataFrame, best: DataFrame) -> DataFrame:
    """How far each lap lies beside its session's best lap at each grid point; the sign tells the side.

    ``points`` are laps aligned by distance with ``position_x`` and
    ``position_z``; ``best`` names one lap for each session.  The best lap's
    direction at a point leads from the point before it to the one after it.
    """
    along = Window.partitionBy("session_id").orderBy("grid_point")
    here = F.struct("grid_point", F.col("position_x").alias("x"), F.col("position_z").alias("z"))
    line = points.join(best, LAP_KEYS).select("session_id", F.col("lap_number").alias("best_lap_number"), "grid_point", here.alias("at"))
    line = line.withColumn("back", F.lag("at").over(along)).withColumn("ahead", F.lead("at").over(along))
    dx, dz = F.col("ahead.x") - F.col("back.x"), F.col("ahead.z") - F.col("back.z")
    length = F.hypot(dx, dz)
    line = line.filter(
        (F.col("back.grid_point") == F.col("grid_point") - 1) & (F.col("ahead.grid_point") == F.col("grid_point") + 1) & (length > 0)
    ).select("session_id", "grid_point", "best_lap_number", "at", (dx / length).alias("ux"), (dz / length).alias("uz"))
    offset = (F.col("position_x") - F.col("at.x")) * F.col("uz") - (F.col("position_z") - F.col("at.z")) * F.col("ux")
    return (
        points.join(line, ["session_id", "grid_point"])
        .select(*LAP_KEYS, "grid_point", "dist_m", "best_lap_number", offset.alias("offset_m"))
        .filter(F.col("offset_m").isNotNull())
    )


_CLOSEST = pa.schema(
    {"session_id": pa.int64(), "lap_number": pa.int32(), "ref_session_id": pa.int64(), "ref_lap_number": pa.int32(),
     "speed_diff_kmh": pa.float64(), "gap_s": pa.float64()}
)


def _closest_in_block(rows: pa.Table) -> pa.Table:
    """For each lap that learns, the most similar faster lap by another driver among the block's teachers."""
    rows = rows.sort_by("session_id")  # the first of equally similar laps is the one wanted
    speeds = rows["speeds"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
    session, lap, driver, time, learns = (
        rows[c].to_numpy() for c in ("session_id", "lap_number", "driver_id", "lap_time_s", "learns")
    )
    teachers = np.flatnonzero(~learns)
    found = []
    for i in np.flatnonzero(learns):
        faster = teachers[(time[teachers] < time[i]) & (driver[teachers] != driver[i])]
        apart = speeds[faster] - speeds[i]
        shared = np.count_nonzero(~np.isnan(apart), axis=1)
        faster, apart, shared = faster[shared > 0], apart[shared > 0], shared[shared > 0]
        if len(faster):
            diff = np.sqrt(np.nansum(apart**2, axis=1) / shared)
            j = faster[np.argmin(diff)]
            found.append((session[i], lap[i], session[j], lap[j], diff.min(), time[i] - time[j]))
    columns = zip(*found) if found else [[]] * len(_CLOSEST)
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, _CLOSEST.types)], schema=_CLOSEST)


def closest_faster_laps(laps: DataFrame, points: DataFrame, laps_per_block: int = 1024) -> DataFrame:
    """For each lap the faster lap of another driver with the most similar speeds, on the same track and in the same class.

    ``laps`` has one lap per session with ``track_id``, ``car_class``,
    ``driver_id`` and ``lap_time_s``; ``points`` are their speeds by distance.
    The laps of a track and class are split into blocks, and each task compares
    two blocks, so a popular track spreads over many tasks and no pair of laps
    becomes a row.
    """
    group = ["track_id", "car_class"]
    blocks = laps.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / laps_per_block).alias("blocks"))
    by_point = F.map_from_entries(F.collect_list(F.struct("grid_point", "speed_kmh")))
    traces = points.groupBy(*LAP_KEYS).agg(by_point.alias("by_point"))
    speeds = F.transform(F.sequence(F.lit(0), F.lit(GRID_STEPS)), lambda k: F.try_element_at("by_point", k))
    own = F.pmod(F.xxhash64("session_id"), F.col("blocks"))
    roles = F.flatten(
        F.transform(
            F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
            lambda k: F.array(
                F.struct(own.alias("learners"), k.alias("teachers"), F.lit(True).alias("learns")),
                F.struct(k.alias("learners"), own.alias("teachers"), F.lit(False).alias("learns")),
            ),
        )
    )
    placed = laps.join(blocks, group).join(traces, LAP_KEYS)
    copies = placed.select(*group, *LAP_KEYS, "driver_id", "lap_time_s", speeds.alias("speeds"), F.inline(roles))
    fields = "session_id long, lap_number int, ref_session_id long, ref_lap_number int, speed_diff_kmh double, gap_s double"
    closest = copies.groupBy(*group, "learners", "teachers").applyInArrow(_closest_in_block, fields)
    best = F.min(F.struct("speed_diff_kmh", "ref_session_id", "ref_lap_number", "gap_s")).alias("r")
    return closest.groupBy(*LAP_KEYS).agg(best).select(
        *LAP_KEYS, "r.ref_session_id", "r.ref_lap_number", "r.speed_diff_kmh", "r.gap_s"
    )


_SURVEY = pa.schema(
    {"track_id": pa.int64(), "corner_no": pa.int32(), "start_m": pa.float64(), "apex_m": pa.float64(),
     "end_m": pa.float64(), "apex_speed_kmh": pa.float64(), "laps": pa.int64()}
)


def _profile_corners(prominence: float):
    def last_highest(speed: np.ndarray, start: int, end: int) -> int:
        return end - int(np.argmax(speed[start : end + 1][::-1]))

    def run(key: tuple, profile: pa.Table) -> pa.Table:
        profile = profile.sort_by("grid_point")
        dist, speed, laps = (profile[c].to_numpy() for c in ("dist_m", "speed_kmh", "laps"))
        apex = valley_positions(speed, 0, prominence)
        cuts = [0, *apex, len(speed) - 1]
        rows = [
            (key[0].as_py(), n, dist[last_highest(speed, cuts[n - 1], at)], dist[at], dist[last_highest(speed, at, cuts[n + 1])],
             speed[at], laps[at])
            for n, at in enumerate(apex, 1)
        ]
        columns = zip(*rows) if rows else [[]] * len(_SURVEY)
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, _SURVEY.types)], schema=_SURVEY)

    return run


def corners_of_profiles(profiles: DataFrame, prominence: float = DEFAULT_CORNERS.prominence) -> DataFrame:
    """Corners of each track: the speed valleys of its profile, with the fastest points before and after each.

    ``profiles`` has one row per track and grid point, at most 201 a track.
    """
    fields = "track_id long, corner_no int, start_m double, apex_m double, end_m double, apex_speed_kmh double, laps long"
    return profiles.groupBy("track_id").applyInArrow(_profile_corners(prominence), fields)


def pace_factors(laps: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Lap time factors of tracks, cars and drivers: ridge regression of the logarithm of ``lap_time_s``.

    Given the other terms, each driver's term has a closed form.  Putting it
    into the equations leaves one unknown per track and car, however many
    drivers and laps there are.  Spark adds up the coefficients of this small
    system; only they, the square of the number of catalogued tracks and cars,
    are gathered and solved, and the drivers' terms are computed from the
    solution in Spark.
    """
    def term(kind: str, key) -> F.Column:
        return F.struct(F.lit(kind).alias("kind"), key.cast("long").alias("id"))

    cells = laps.groupBy("track_id", "car_id", "driver_id").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(F.log("lap_time_s")).alias("total")
    )
    terms = [term("all", F.lit(0)), term("track", F.col("track_id")), term("car", F.col("car_id"))]
    sums_of = [(t, "n") for t in terms] + [(term("time", F.lit(0)), "total")]
    amounts = F.array(*[F.struct(t.alias("term"), F.col(c).alias("amount")) for t, c in sums_of])
    of_laps = cells.select(F.explode(F.array(*terms)).alias("a"), amounts.alias("amounts")).select("a", F.inline("amounts"))
    per_driver = cells.select("driver_id", F.inline(amounts)).groupBy("driver_id", "term").agg(F.sum("amount").alias("amount"))
    drivers = per_driver.groupBy("driver_id").agg(
        F.collect_list(F.struct("term", "amount")).alias("amounts"),
        F.max(F.when(F.col("term.kind") == "all", F.col("amount"))).alias("n"),
    )
    of_drivers = (
        drivers.select("n", F.explode("amounts").alias("a"), "amounts")
        .select("n", "a", F.inline("amounts"))
        .filter(F.col("a.term.kind") != "time")
        .select(F.col("a.term").alias("a"), "term", (-F.col("a.amount") * F.col("amount") / (F.col("n") + penalty)).alias("amount"))
    )
    # The number of laps is kept apart from the sums, so that it stays exact.
    both = of_laps.select("a", "term", "amount", F.col("amount").alias("laps")).unionByName(of_drivers.withColumn("laps", F.lit(0.0)))
    sums = both.groupBy("a", "term").agg(F.sum("amount").alias("amount"), F.sum("laps").alias("laps")).collect()

    place = {key: i for i, key in enumerate(sorted({tuple(r.a) for r in sums}))}
    matrix, right = np.diag([0.0 if kind == "all" else penalty for kind, _ in place]), np.zeros(len(place))
    count = {}
    for r in sums:
        if r.term.kind == "time":
            right[place[tuple(r.a)]] += r.amount
        else:
            matrix[place[tuple(r.a)], place[tuple(r.term)]] += r.amount
            if r.a == r.term:
                count[tuple(r.a)] = int(r.laps)
    solution = np.linalg.solve(matrix.reshape(len(place), len(place)), right)
    solved = laps.sparkSession.createDataFrame(
        [(kind, key, float(solution[i]), count[kind, key]) for (kind, key), i in place.items()],
        "kind string, id long, value double, laps long",
    )
    known = per_driver.select("driver_id", "term.*", "amount").join(F.broadcast(solved.select("kind", "id", "value")), ["kind", "id"], "left")
    n = F.max(F.when(F.col("kind") == "all", F.col("amount")))
    left_over = F.sum(F.when(F.col("kind") == "time", F.col("amount")).otherwise(-F.col("amount") * F.col("value")))
    of_driver = known.groupBy("driver_id").agg((left_over / (n + penalty)).alias("value"), n.cast("long").alias("laps"))
    factors = solved.filter(F.col("kind") != "all").unionByName(
        of_driver.select(F.lit("driver").alias("kind"), F.col("driver_id").alias("id"), "value", "laps")
    )
    return factors.select("kind", "id", F.exp("value").alias("time_factor"), "laps")
