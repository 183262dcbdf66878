"""Point-in-time features for every entrant of every race, in one plan.

History of an entrant is the same driver's (or team's, or driver-at-circuit)
entrant rows in races dated strictly before its race.  Each feature is a
window aggregate over a frame that ends one row before the current row; the
value is then taken from the first row of each (entity, date) group and
given to every row of that date, so two races on one date (or a team-mate's
row in the same race) never leak into each other's history.

Windows run per entity and season, so no task holds all rows of one driver or
team; what earlier seasons add comes from a table with a row per entity and
season.  Filtering to one race or season happens after
the windows, so history is never cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.laptime import lap_time_ms
from paddock.operators.analytics import latest_results, wet_races
from paddock.operators.cleaning import dedup_keep_last

# Retirement statuses that end a driver's race early (exact, case-sensitive match).
DRIVER_DNF_STATUSES = ("Engine", "Transmission", "Electrical", "Hydraulics", "Brakes",
                       "Suspension", "Collision", "Spun off")
# The mechanical subset of the driver list.
MECHANICAL_DNF_STATUSES = ("Engine", "Transmission", "Electrical", "Hydraulics", "Brakes",
                           "Suspension")
# Team reliability also counts accidents as retirements.
TEAM_DNF_STATUSES = DRIVER_DNF_STATUSES + ("Accident",)

ROLLING_WINDOW = 5
FORM_WINDOW = 3
MIN_HISTORY = 2
NEVER_VISITED_TRACK_SCORE = 100.0

FEATURES = (
    "rolling_avg_points_5r", "rolling_avg_finish_pos_5r", "rolling_points_trend",
    "recent_form_points", "recent_form_finish_pos", "recent_form_quali_pos",
    "lap_consistency_std", "avg_lap_time_ms", "fastest_lap_time_ms",
    "dnf_probability", "mechanical_dnf_rate", "consecutive_finishes",
    "driver_performance_index", "wet_race_experience", "wet_race_avg_points",
    "constructor_avg_points_5r", "constructor_reliability_score", "constructor_performance_index",
    "track_avg_points", "track_avg_finish_pos", "track_best_finish_pos", "track_experience_races",
    "quali_position", "quali_gap_to_pole_ms", "grid_position_gain_potential",
    "overall_strength_index",
)

FEATURE_TYPES = {
    "fastest_lap_time_ms": "bigint", "consecutive_finishes": "int", "wet_race_experience": "int",
    "track_best_finish_pos": "int", "track_experience_races": "int", "quali_position": "int",
    "quali_gap_to_pole_ms": "bigint",
}

ENTRANT_COLS = ("constructor_id", "grid", "position", "position_order", "points", "laps",
                "milliseconds", "status")


def entrants(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Results (latest row per race and driver) joined to races and known drivers."""
    r = latest_results(results.select("result_id", "race_id", "driver_id", *ENTRANT_COLS),
                       list(ENTRANT_COLS))
    ra = races.select("race_id", F.col("date").alias("race_date"), "circuit_id", "year", "round")
    return (r.join(ra, "race_id")
             .join(drivers.select("driver_id"), "driver_id", "left_semi"))


def chosen_qualifying(qualifying: DataFrame) -> DataFrame:
    """The latest qualifying row per (race_id, driver_id), with q3 in milliseconds and the race's pole."""
    q = dedup_keep_last(qualifying.select("qualify_id", "race_id", "driver_id", "constructor_id",
                                          "position", "q3"),
                        ["race_id", "driver_id"], ["qualify_id"])
    q = q.withColumn("q3_ms", lap_time_ms(F.col("q3")))
    return q.withColumn("pole_ms", F.min("q3_ms").over(Window.partitionBy("race_id")))


def qualifying_features(q: DataFrame) -> DataFrame:
    """quali_position, gap to the race's fastest q3 and grid gain potential per chosen row."""
    pos = F.col("position")
    return q.select(
        "race_id", "driver_id",
        pos.cast("int").alias("quali_position"),
        (F.col("q3_ms") - F.col("pole_ms")).cast("bigint").alias("quali_gap_to_pole_ms"),
        F.when(pos.isNotNull(), F.greatest(F.lit(0.0), 0.5 * (20 - pos))).alias("grid_position_gain_potential"))


def _first_of_date(cols: list[str], partition: list[str], order: list[str]) -> list[Column]:
    """Each column's value at the first row of its (partition, race_date) group."""
    w = Window.partitionBy(*partition, "race_date").orderBy(*order)
    return [F.first(F.col(c)).over(w).alias(c) for c in cols]


def _replace_with_first_of_date(df: DataFrame, cols: list[str], partition: list[str],
                                order: list[str]) -> DataFrame:
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep, *_first_of_date(cols, partition, order))


def _is_in(col: str, values) -> Column:
    return F.coalesce(F.col(col).isin(list(values)), F.lit(False))


def driver_index_expr(p: Column, a: Column, s: Column) -> Column:
    """0.4*min(100, 4p) + 0.4*max(0, 100 - 5a) + 0.2*max(0, 100 - 5s); NULL if p or a is NULL."""
    v = (0.4 * F.least(F.lit(100.0), 4 * p) + 0.4 * F.greatest(F.lit(0.0), 100 - 5 * a)
         + 0.2 * F.greatest(F.lit(0.0), 100 - 5 * F.coalesce(s, F.lit(0.0))))
    return F.when(p.isNotNull() & a.isNotNull(), v)


def _race_sums(rows: Column) -> Column:
    """Per-race point sums of an array of struct(race_id, pts)."""
    ids = F.array_distinct(F.transform(rows, lambda x: x["race_id"]))
    return F.transform(ids, lambda rid: F.aggregate(F.filter(rows, lambda x: x["race_id"] == rid),
                                                    F.lit(0.0), lambda acc, x: acc + x["pts"]))


def _mean_std(sums: Column) -> tuple[Column, Column]:
    n = F.size(sums)
    m = F.aggregate(sums, F.lit(0.0), lambda acc, x: acc + x) / n
    ss = F.aggregate(sums, F.lit(0.0), lambda acc, x: acc + (x - m) * (x - m))
    s = F.when(n > 1, F.sqrt(ss / (n - 1))).otherwise(F.lit(0.0))
    return F.when(n > 0, m), s


def constructor_index_expr(m: Column, s: Column) -> Column:
    """0.6*min(100, 2m) + 0.4*max(0, 100 - 3s)."""
    return F.when(m.isNotNull(), 0.6 * F.least(F.lit(100.0), 2 * m)
                  + 0.4 * F.greatest(F.lit(0.0), 100 - 3 * s))


def overall_index_expr(d: Column, c: Column, a: Column, v: Column,
                       never_visited: float = NEVER_VISITED_TRACK_SCORE) -> Column:
    """0.35d + 0.35c + 0.2*track + min(10, 0.5v); track is 100 (no visit), 50 (zero points) or min(100, 4a)."""
    track = (F.when(a.isNull(), F.lit(never_visited)).when(a == 0, F.lit(50.0))
             .otherwise(F.least(F.lit(100.0), 4 * a)))
    return F.when(d.isNotNull() & c.isNotNull(),
                  0.35 * d + 0.35 * c + 0.2 * track + F.least(F.lit(10.0), 0.5 * v))


def _frames(w: Window, size: int, current: bool):
    """Frame of the last ``size`` rows ending before (or at, for a state) the current row."""
    hi = 0 if current else -1
    return w.rowsBetween(hi - size + 1, hi), w.rowsBetween(Window.unboundedPreceding, hi)


DRIVER_STATE_COLS = ("_rn", "_n", "_pts5", "_pos5", "_posstd5", "_trend", "_pts3", "_pos3", "_grid3",
                     "_msstd5", "_msavg5", "_msmin5", "_dnf", "_mech", "_lastdnf", "_wetn", "_wetpts")


def driver_features_from_state(e: DataFrame, min_history: int = MIN_HISTORY) -> DataFrame:
    """Driver features from the driver aggregates of a row's history (``_n`` rows, last one numbered ``_n``)."""
    n = F.col("_n")
    gate = n >= min_history
    out = {
        "rolling_avg_points_5r": F.when(gate, F.col("_pts5")),
        "rolling_avg_finish_pos_5r": F.when(gate, F.col("_pos5")),
        "rolling_points_trend": F.when(gate, F.coalesce(F.col("_trend"), F.lit(0.0))),
        "recent_form_points": F.when(gate, F.col("_pts3")),
        "recent_form_finish_pos": F.when(gate, F.col("_pos3")),
        "recent_form_quali_pos": F.when(gate, F.col("_grid3")),
        "lap_consistency_std": F.when(gate, F.col("_msstd5")),
        "avg_lap_time_ms": F.when(gate, F.col("_msavg5")),
        "fastest_lap_time_ms": F.when(gate, F.col("_msmin5")).cast("bigint"),
        "dnf_probability": F.when(gate, F.col("_dnf").cast("double")),
        "mechanical_dnf_rate": F.when(gate, F.col("_mech").cast("double")),
        "consecutive_finishes": F.when(gate, n - F.coalesce(F.col("_lastdnf"), F.lit(0)))
                                 .otherwise(0).cast("int"),
        "driver_performance_index": F.when(gate, driver_index_expr(F.col("_pts5"), F.col("_pos5"),
                                                                    F.col("_posstd5"))),
        "wet_race_experience": F.when(gate, F.coalesce(F.col("_wetn"), F.lit(0))).otherwise(0).cast("int"),
        "wet_race_avg_points": F.when(gate, F.col("_wetpts")),
    }
    return e.withColumns(out).drop(*[c for c in DRIVER_STATE_COLS if c in e.columns])


def add_driver_features(e: DataFrame, window: int = ROLLING_WINDOW, form: int = FORM_WINDOW,
                        min_history: int = MIN_HISTORY) -> DataFrame:
    """Driver windows on entrant rows carrying race_date, points, status and ``wet``."""
    e = driver_state(e, current=False, window=window, form=form)
    e = _replace_with_first_of_date(e, list(DRIVER_STATE_COLS), ["driver_id"], ["race_id"])
    # at the first row of a date group, the rows before it are exactly the earlier-dated ones
    e = e.withColumn("_n", F.col("_rn") - 1)
    return driver_features_from_state(e, min_history)


TRACK_COLS = ("track_avg_points", "track_avg_finish_pos", "track_best_finish_pos", "track_experience_races")


def add_track_features(e: DataFrame) -> DataFrame:
    """Driver-at-circuit history, no minimum."""
    e = track_state(e, current=False)
    return _replace_with_first_of_date(e, list(TRACK_COLS), ["driver_id", "circuit_id"], ["race_id"])


TEAM_STATE_COLS = ("_trn", "_tn", "_trows", "_trel")


def team_features_from_state(e: DataFrame, min_history: int = MIN_HISTORY) -> DataFrame:
    gate = F.col("_tn") >= min_history
    m, s = _mean_std(_race_sums(F.col("_trows")))
    out = {
        "constructor_avg_points_5r": F.when(gate, m),
        "constructor_reliability_score": F.when(gate, F.col("_trel").cast("double")),
        "constructor_performance_index": F.when(gate, constructor_index_expr(m, s)),
    }
    return e.withColumns(out).drop(*[c for c in TEAM_STATE_COLS if c in e.columns])


def add_team_features(e: DataFrame, window: int = ROLLING_WINDOW, min_history: int = MIN_HISTORY) -> DataFrame:
    """Team windows: the last ``window`` result rows of the constructor before the race."""
    e = team_state(e, current=False, window=window)
    e = _replace_with_first_of_date(e, list(TEAM_STATE_COLS), ["constructor_id"], ["race_id", "driver_id"])
    e = e.withColumn("_tn", F.col("_trn") - 1)
    return team_features_from_state(e, min_history)


def _asof(history: DataFrame, probes: DataFrame, partition: list[str], order: list[str],
          state_cols: list[str]) -> DataFrame:
    """For each probe row, the state of the latest history row dated strictly before it.

    History and probes are unioned and windowed per season, ordered by date with
    probes first among equal dates; each probe takes the last state of the rows
    before it, or else the last one of earlier seasons.  No pairs are formed, and
    no task holds all rows of one driver or team.
    """
    st = F.struct(*[F.col(c) for c in state_cols])
    h = history.select(*partition, "race_date", *order, st.alias("_st"), F.lit(1).alias("_kind"))
    p = probes.select(*partition, "race_date", *order,
                      F.lit(None).cast(h.schema["_st"].dataType).alias("_st"), F.lit(0).alias("_kind"))
    u = h.unionByName(p).withColumn(CHUNK_COL, default_chunk())
    part = [*partition, CHUNK_COL]
    before = Window.orderBy(CHUNK_COL).partitionBy(*partition).rowsBetween(Window.unboundedPreceding, -1)
    final = F.max_by(F.when(F.col("_kind") == 1, F.col("_st")), F.when(F.col("_kind") == 1, F.struct("race_date", *order)))
    earlier = u.groupBy(*part).agg(final.alias("_final")).select(*part, F.last("_final", ignorenulls=True).over(before).alias("_earlier"))
    w = Window.partitionBy(*part).orderBy("race_date", "_kind", *order).rowsBetween(Window.unboundedPreceding, -1)
    u = u.withColumn("_prev", F.last("_st", ignorenulls=True).over(w)).where(F.col("_kind") == 0)
    found = u.join(earlier, part).withColumn("_prev", F.coalesce("_prev", "_earlier"))
    return found.select(*partition, "race_date", *order, *[F.col(f"_prev.{c}").alias(c) for c in state_cols])


def asof_history_features(history: DataFrame, probes: DataFrame, min_history: int = MIN_HISTORY) -> DataFrame:
    """Driver, team and track features of probe rows from history rows dated strictly earlier.

    ``history``: entrant rows (as from ``entrants`` plus ``wet``).  ``probes``:
    race_id, driver_id, constructor_id, circuit_id, race_date of the rows to
    featurize; probes never enter any history.  This is the as-of form of the
    window features, used for entry lists of races not yet run and to audit
    the stored features.
    """
    keys = ["race_id", "driver_id"]
    d_state = driver_state(history, current=True)
    d = _asof(d_state, probes, ["driver_id"], ["race_id"], list(DRIVER_STATE_COLS))
    d = d.withColumn("_n", F.coalesce(F.col("_n"), F.lit(0)))
    d = driver_features_from_state(d, min_history).drop("race_date")
    t_state = team_state(history, current=True)
    t = _asof(t_state, probes, ["constructor_id"], ["race_id", "driver_id"], list(TEAM_STATE_COLS))
    t = (t.withColumn("_tn", F.coalesce(F.col("_tn"), F.lit(0)))
          .withColumn("_trows", F.coalesce(F.col("_trows"), F.array().cast(t.schema["_trows"].dataType))))
    t = team_features_from_state(t, min_history).drop("race_date", "constructor_id")
    k_state = track_state(history, current=True)
    k = _asof(k_state, probes, ["driver_id", "circuit_id"], ["race_id"], list(TRACK_COLS))
    k = (k.withColumn("track_experience_races", F.coalesce(F.col("track_experience_races"), F.lit(0)))
          .drop("race_date", "circuit_id"))
    out = probes.join(d, keys).join(t, keys).join(k, keys)
    return out.withColumn("overall_strength_index", overall_index_expr(
        F.col("driver_performance_index"), F.col("constructor_performance_index"),
        F.col("track_avg_points"), F.col("track_experience_races")))


CHUNK_COL = "_chunk"


def default_chunk() -> Column:
    """Rows of one entity are split per season: a race date never spans two chunks."""
    return F.year("race_date")


def chunked_rows(e: DataFrame, entity: list[str], order: list[str], halo: int, halo_cols: list[str],
                 totals: dict[str, Column], maxima: dict[str, Column], latest: dict[str, Column],
                 chunk: Column | None = None) -> DataFrame:
    """Split each entity's rows into chunks so that no window partition holds a whole entity.

    Returns the rows plus copies of the ``halo`` rows that precede each chunk
    (flag ``_halo``), keyed by (entity, chunk), with ``_rn`` the row's number
    within its entity.  For each name in ``totals`` the column ``_off_<name>``
    is its sum over all earlier chunks; for ``maxima`` ``_offmax_<name>`` is the
    maximum, and for ``latest`` (flags) the number of the last flagged row.  The
    per-chunk table has one row per (entity, chunk), so a hot entity adds chunks, not
    a bigger task.
    """
    e = e.withColumn(CHUNK_COL, chunk if chunk is not None else default_chunk())
    part = [*entity, CHUNK_COL]
    w = Window.partitionBy(*part)
    e = e.withColumns({"_crn": F.row_number().over(w.orderBy(*order)), "_cn": F.count(F.lit(1)).over(w)})
    last_rows = F.collect_list(F.when(F.col("_crn") > F.col("_cn") - halo, F.struct(F.col("_crn").cast("long").alias("_rn"), *halo_cols)))
    per_chunk = e.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"), last_rows.alias("_tail"),
                                     *[F.sum(v).alias(f"_t_{k}") for k, v in totals.items()],
                                     *[F.max(v).alias(f"_m_{k}") for k, v in maxima.items()],
                                     *[F.max(F.when(v, F.col("_crn"))).alias(f"_l_{k}") for k, v in latest.items()])
    by_chunk = Window.partitionBy(*entity).orderBy(CHUNK_COL)
    w_prev = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.withColumn("_off_n", F.coalesce(F.sum("_n").over(w_prev), F.lit(0)))
    offsets = offsets.withColumn("_tail", F.transform("_tail", lambda x: x.withField("_rn", x["_rn"] + F.col("_off_n"))))
    # each earlier chunk has a row at least, so the last `halo` chunks hold the last `halo` rows
    near = F.flatten(F.collect_list("_tail").over(by_chunk.rowsBetween(-max(halo, 1), -1)))
    offsets = offsets.select(
        *part, "_off_n", near.alias("_before"),
        *[F.coalesce(F.sum(f"_t_{k}").over(w_prev), F.lit(0)).alias(f"_off_{k}") for k in totals],
        *[F.max(f"_m_{k}").over(w_prev).alias(f"_offmax_{k}") for k in maxima],
        *[F.max(F.col("_off_n") + F.col(f"_l_{k}")).over(w_prev).alias(f"_offmax_{k}") for k in latest])
    e = e.join(offsets, part).withColumn("_rn", F.col("_off_n") + F.col("_crn"))
    if halo <= 0:
        return e.drop("_before").withColumn("_halo", F.lit(False))
    # the first row of a chunk unfolds into the rows before it and itself (NULL)
    own = F.array(F.lit(None).cast(e.schema["_before"].dataType.elementType))
    before = F.filter("_before", lambda x: x["_rn"] > F.col("_off_n") - halo)
    e = e.withColumn("_copy", F.explode(F.when(F.col("_crn") == 1, F.concat(before, own)).otherwise(own))).drop("_before")
    copied = F.col("_copy").isNotNull()
    return e.withColumns({c: F.when(copied, F.col("_copy")[c]).otherwise(F.col(c)) for c in ["_rn", *halo_cols]} | {"_halo": copied}).drop("_copy")


def _chunk_total(k: str) -> Column:
    """Sum of ``k`` over earlier chunks plus over the earlier rows of this chunk."""
    return F.col(f"_off_{k}") + F.coalesce(F.col(f"_in_{k}"), F.lit(0))


def _drop_chunk_columns(c: DataFrame, extra: list[str]) -> DataFrame:
    drop = [x for x in c.columns if x.startswith(("_in_", "_off_", "_offmax_", "_t_"))]
    return c.drop(*drop, CHUNK_COL, "_crn", "_cn", "_halo", *extra)


def driver_state(e: DataFrame, current: bool, window: int = ROLLING_WINDOW, form: int = FORM_WINDOW,
                         chunk: Column | None = None) -> DataFrame:
    """Driver aggregates over the history frame of each row, plus ``_n`` rows counted.

    ``current=False``: frames end one row before the row (its history).
    ``current=True``: frames end at the row (the state after it), for as-of lookups.
    Windows run per (driver, season): the last rows of earlier seasons come in as a
    halo for the sliding frames, and the unbounded frames add the totals of earlier seasons.
    """
    dnf = F.when(_is_in("status", DRIVER_DNF_STATUSES), 1).otherwise(0)
    mech = F.when(_is_in("status", MECHANICAL_DNF_STATUSES), 1).otherwise(0)
    wet = F.when(F.col("wet"), 1).otherwise(0)
    wet_pts = F.when(F.col("wet"), F.col("points"))
    totals = {"dnf": dnf, "mech": mech, "wet": wet, "wetpts": wet_pts,
              "wetcnt": F.when(wet_pts.isNotNull(), 1).otherwise(0)}
    c = chunked_rows(e, ["driver_id"], ["race_date", "race_id"], window,
                     ["points", "position_order", "grid", "milliseconds"], totals,
                     {}, {"lastdnf": dnf == 1}, chunk)
    w = Window.partitionBy("driver_id", CHUNK_COL).orderBy("_rn")
    pw, _ = _frames(w, window, current)
    pf, _ = _frames(w, form, current)
    _, prior = _frames(w, 1, current)
    own = ~F.col("_halo")
    c = c.withColumns({
        "_pts5": F.avg("points").over(pw),
        "_pos5": F.avg("position_order").over(pw),
        "_posstd5": F.stddev_samp("position_order").over(pw),
        "_trend": F.regr_slope(F.col("points"), -F.col("_rn").cast("double")).over(pw),
        "_pts3": F.avg("points").over(pf),
        "_pos3": F.avg("position_order").over(pf),
        "_grid3": F.avg("grid").over(pf),
        "_msstd5": F.stddev_samp("milliseconds").over(pw),
        "_msavg5": F.avg("milliseconds").over(pw),
        "_msmin5": F.min("milliseconds").over(pw),
        "_in_dnf": F.sum(F.when(own, dnf)).over(prior),
        "_in_mech": F.sum(F.when(own, mech)).over(prior),
        "_in_lastdnf": F.max(F.when(own & (dnf == 1), F.col("_rn"))).over(prior),
        "_in_wet": F.sum(F.when(own, wet)).over(prior),
        "_in_wetpts": F.sum(F.when(own, wet_pts)).over(prior),
        "_in_wetcnt": F.sum(F.when(own & wet_pts.isNotNull(), 1)).over(prior),
    }).where(~F.col("_halo"))
    n = F.col("_rn") if current else F.col("_rn") - 1
    tot = _chunk_total
    c = c.withColumns({
        "_dnf": F.when(n > 0, tot("dnf") / n),
        "_mech": F.when(n > 0, tot("mech") / n),
        "_lastdnf": F.greatest(F.col("_in_lastdnf"), F.col("_offmax_lastdnf")),
        "_wetn": F.when(n > 0, tot("wet")),
        "_wetpts": F.when(tot("wetcnt") > 0, tot("wetpts") / tot("wetcnt")),
        "_n": n,
    })
    return _drop_chunk_columns(c, [])


def track_state(e: DataFrame, current: bool, chunk: Column | None = None) -> DataFrame:
    """Aggregates of a driver at a circuit, per season, earlier seasons entering as offsets."""
    pts, pos = F.col("points"), F.col("position_order")
    totals = {"pts": pts, "ptscnt": F.when(pts.isNotNull(), 1).otherwise(0),
              "pos": pos, "poscnt": F.when(pos.isNotNull(), 1).otherwise(0)}
    # the best (lowest) finish of earlier chunks is minus the maximum of minus the finish
    c = chunked_rows(e, ["driver_id", "circuit_id"], ["race_date", "race_id"], 0, [], totals, {"negbest": -pos}, {}, chunk)
    w = Window.partitionBy("driver_id", "circuit_id", CHUNK_COL).orderBy("_rn")
    _, prior = _frames(w, 1, current)
    c = c.withColumns({
        "_in_pts": F.sum(pts).over(prior), "_in_ptscnt": F.count(pts).over(prior),
        "_in_pos": F.sum(pos).over(prior), "_in_poscnt": F.count(pos).over(prior),
        "_in_best": F.min(pos).over(prior),
    })
    tot = _chunk_total
    n = F.col("_rn") if current else F.col("_rn") - 1
    c = c.withColumns({
        "track_avg_points": F.when(tot("ptscnt") > 0, tot("pts") / tot("ptscnt")),
        "track_avg_finish_pos": F.when(tot("poscnt") > 0, tot("pos") / tot("poscnt")),
        "track_best_finish_pos": F.least(F.col("_in_best"), -F.col("_offmax_negbest")).cast("int"),
        "track_experience_races": n.cast("int"),
    })
    return _drop_chunk_columns(c, ["_rn"])


def team_state(e: DataFrame, current: bool, window: int = ROLLING_WINDOW,
                       chunk: Column | None = None) -> DataFrame:
    """Team aggregates per season, with a halo of the team's last rows before each season."""
    fin = F.when(_is_in("status", TEAM_DNF_STATUSES), 0).otherwise(1)
    pts = F.coalesce(F.col("points"), F.lit(0.0)).cast("double")
    c = chunked_rows(e.withColumn("_pts", pts), ["constructor_id"], ["race_date", "race_id", "driver_id"], window,
                     ["race_id", "_pts"], {"fin": fin}, {}, {}, chunk)
    w = Window.partitionBy("constructor_id", CHUNK_COL).orderBy("_rn")
    pw, prior = _frames(w, window, current)
    c = c.withColumns({
        "_trows": F.collect_list(F.struct(F.col("race_id"), F.col("_pts").alias("pts"))).over(pw),
        "_in_fin": F.sum(F.when(~F.col("_halo"), fin)).over(prior),
    }).where(~F.col("_halo"))
    n = F.col("_rn") if current else F.col("_rn") - 1
    c = c.withColumns({
        "_trn": F.col("_rn"),
        "_trel": F.when(n > 0, (F.col("_off_fin") + F.coalesce(F.col("_in_fin"), F.lit(0))) / n),
        "_tn": n,
    })
    return _drop_chunk_columns(c, ["_rn", "_pts"])


def lap_pace_features(e: DataFrame, laps: DataFrame, window: int = ROLLING_WINDOW, min_history: int = MIN_HISTORY) -> DataFrame:
    """Mean of the medians, mean of the spreads, and best of the laps in a driver's last ``window`` races before each entry.

    ``laps`` has race_id, driver_id and milliseconds; laps without a time do not
    count, and races without laps are skipped, not replaced by older ones.
    """
    ms = F.col("milliseconds")
    pace = laps.where(ms.isNotNull()).groupBy("race_id", "driver_id").agg(F.median(ms).alias("_median"), F.stddev_samp(ms).alias("_spread"), F.min(ms).alias("_best"))
    rows = e.select("race_id", "driver_id", "race_date").join(pace, ["race_id", "driver_id"], "left")
    c = chunked_rows(rows, ["driver_id"], ["race_date", "race_id"], window, ["_median", "_spread", "_best"], {}, {}, {})
    past, _ = _frames(Window.partitionBy("driver_id", CHUNK_COL).orderBy("_rn"), window, current=False)
    found = {"median_lap_time_ms": F.avg("_median").over(past), "lap_consistency_std": F.avg("_spread").over(past), "fastest_lap_time_ms": F.min("_best").over(past)}
    c = c.withColumns(found).where(~F.col("_halo"))
    c = _replace_with_first_of_date(c, ["_rn", *found], ["driver_id"], ["race_id"])
    return c.select("race_id", "driver_id", *[F.when(F.col("_rn") > min_history, F.col(name)).alias(name) for name in found])


def feature_frame(results: DataFrame, races: DataFrame, drivers: DataFrame, qualifying: DataFrame,
                  weather: DataFrame | None = None) -> DataFrame:
    """Entrant rows with their own result, race context and all 26 features."""
    e = entrants(results, races, drivers)
    if weather is not None:
        e = e.join(wet_races(weather), "race_id", "left").withColumn("wet", F.coalesce("wet", F.lit(False)))
    else:
        e = e.withColumn("wet", F.lit(False))
    e = add_team_features(add_track_features(add_driver_features(e)))
    e = e.join(qualifying_features(chosen_qualifying(qualifying)), ["race_id", "driver_id"], "left")
    e = e.withColumn("overall_strength_index",
                     overall_index_expr(F.col("driver_performance_index"),
                                        F.col("constructor_performance_index"),
                                        F.col("track_avg_points"), F.col("track_experience_races")))
    return e.withColumns({f: F.col(f).cast(FEATURE_TYPES.get(f, "double")) for f in FEATURES})


def feature_table(results: DataFrame, races: DataFrame, drivers: DataFrame, qualifying: DataFrame,
                  weather: DataFrame | None = None) -> DataFrame:
    """race_id, driver_id, constructor_id and the 26 features, one row per entrant."""
    return feature_frame(results, races, drivers, qualifying, weather).select(
        "race_id", "driver_id", "constructor_id", *FEATURES)


def training_rows(ff: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Model rows: keys, year, round, date, targets and the 26 features, oldest race first.

    Targets come from the entrant's own result: is_winner (position 1),
    is_top3 (position <= 3; NULL gives 0), points; starting_position is grid.
    """
    if years is not None:
        ff = ff.where(F.col("year").isin(list(years)))
    pos = F.col("position")
    return (ff.select(
        "race_id", "driver_id", "year", "round", "race_date",
        F.col("grid").cast("int").alias("starting_position"),
        F.when(pos == 1, 1).otherwise(0).alias("is_winner"),
        F.when(pos <= 3, 1).otherwise(0).alias("is_top3"),
        F.col("points").cast("double").alias("points"),
        "constructor_id", *FEATURES)
        .orderBy("race_date", "race_id", "driver_id"))
