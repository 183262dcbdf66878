"""Season reports, dimension lookups and table statistics.

Every report is a plain group-by or join that Spark runs as partial + final
aggregation; dimension tables (races, drivers, teams, circuits) are joined by
id and left to the planner, which broadcasts them while their measured size
stays under the broadcast threshold and falls back to a shuffle join beyond.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.cleaning import dedup_keep_last

RESULT_KEY = ("race_id", "driver_id")


def latest_results(results: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per (race_id, driver_id): the row with the largest result_id.

    Only ``cols`` (plus the key and result_id) are carried, so the scan reads
    no other column.
    """
    if cols is not None:
        keep = list(dict.fromkeys(["result_id", *RESULT_KEY, *cols]))
        results = results.select(*keep)
    return dedup_keep_last(results, RESULT_KEY, ["result_id"])


def full_name(forename: Column, surname: Column) -> Column:
    return F.concat(forename, F.lit(" "), surname)


def _count_if(pred: Column) -> Column:
    return F.count(F.when(pred, F.lit(1)))


def driver_standings(results: DataFrame, races: DataFrame, drivers: DataFrame,
                     constructors: DataFrame) -> DataFrame:
    """Per (year, driver, team name): points, wins, podiums, mean finishing rank, entries."""
    r = latest_results(results, ["constructor_id", "points", "position", "position_order"])
    joined = (r.join(races.select("race_id", "year"), "race_id")
               .join(drivers.select("driver_id", full_name(F.col("forename"), F.col("surname"))
                                    .alias("driver_name")), "driver_id")
               .join(constructors.select("constructor_id", F.col("name").alias("constructor_name")),
                     "constructor_id"))
    return (joined.groupBy("year", "driver_id", "constructor_name")
            .agg(F.first("driver_name").alias("driver_name"),
                 F.coalesce(F.sum("points"), F.lit(0.0)).alias("total_points"),
                 _count_if(F.col("position") == 1).alias("wins"),
                 _count_if(F.col("position") <= 3).alias("podiums"),
                 F.avg("position_order").alias("avg_finish_position"),
                 F.count(F.lit(1)).alias("races_completed"))
            .select("year", "driver_id", "driver_name", "constructor_name", "total_points", "wins",
                    "podiums", "avg_finish_position", "races_completed")
            .orderBy("year", F.desc("total_points"), "driver_id", "constructor_name"))


def constructor_standings(results: DataFrame, races: DataFrame, constructors: DataFrame) -> DataFrame:
    """Per (year, team): total points, wins and distinct drivers used."""
    r = latest_results(results, ["constructor_id", "points", "position"])
    joined = (r.join(races.select("race_id", "year"), "race_id")
               .join(constructors.select("constructor_id", F.col("name").alias("constructor_name")),
                     "constructor_id"))
    return (joined.groupBy("year", "constructor_id")
            .agg(F.first("constructor_name").alias("constructor_name"),
                 F.coalesce(F.sum("points"), F.lit(0.0)).alias("total_points"),
                 _count_if(F.col("position") == 1).alias("wins"),
                 F.countDistinct("driver_id").alias("drivers_used"))
            .orderBy("year", F.desc("total_points"), "constructor_id"))


def races_per_season(races: DataFrame) -> DataFrame:
    return (races.groupBy("year").agg(F.count(F.lit(1)).alias("race_count")).orderBy("year"))


def points_per_season(results: DataFrame, races: DataFrame, drivers: DataFrame,
                      constructors: DataFrame) -> DataFrame:
    r = latest_results(results, ["constructor_id", "points"])
    joined = (r.join(races.select("race_id", "year"), "race_id")
               .join(drivers.select("driver_id"), "driver_id", "left_semi")
               .join(constructors.select("constructor_id"), "constructor_id", "left_semi"))
    return (joined.groupBy("year").agg(F.sum("points").cast("double").alias("total_points"))
            .orderBy("year"))


def season_top_drivers(results: DataFrame, races: DataFrame, drivers: DataFrame,
                       from_year: int = 2021, k: int = 5) -> DataFrame:
    """Top k drivers by points per season from ``from_year``; ties by driver_id.

    The per-season cut is a ``row_number() <= k`` filter, which Spark plans as
    a group limit before the final window, so only k rows per year survive
    each partition.
    """
    r = latest_results(results, ["points"])
    joined = (r.join(races.select("race_id", "year").where(F.col("year") >= from_year), "race_id")
               .join(drivers.select("driver_id", "surname"), "driver_id"))
    totals = joined.groupBy("year", "driver_id").agg(F.first("surname").alias("surname"),
                                                      F.sum("points").alias("total_points"))
    w = Window.partitionBy("year").orderBy(F.desc_nulls_last("total_points"), "driver_id")
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("year", F.col("rank").cast("int").alias("rank"), "driver_id", "surname",
                    F.col("total_points").cast("double").alias("total_points"))
            .orderBy("year", "rank"))


def top_values(df: DataFrame, col: str, k: int, count_name: str) -> DataFrame:
    """The k most frequent non-NULL values, by count descending then value."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.desc(count_name), F.asc(col)).limit(k))


def top_nationalities(drivers: DataFrame, k: int = 15) -> DataFrame:
    return top_values(drivers, "nationality", k, "driver_count")


def race_calendar(races: DataFrame, circuits: DataFrame, year: int | None = None) -> DataFrame:
    r = races if year is None else races.where(F.col("year") == year)
    c = circuits.select("circuit_id", F.col("name").alias("circuit_name"), "country")
    return (r.join(c, "circuit_id")
            .select("race_id", "series_id", "year", "round", "name", "date", "circuit_name", "country")
            .orderBy(F.desc("year"), "round", "series_id", "race_id"))


def _entered(results: DataFrame, races: DataFrame, year: int | None, id_col: str) -> DataFrame:
    r = results.select("race_id", id_col)
    if year is not None:
        r = r.join(races.where(F.col("year") == year).select("race_id"), "race_id", "left_semi")
    return r


def season_drivers(drivers: DataFrame, results: DataFrame, races: DataFrame,
                   year: int | None = None) -> DataFrame:
    """Drivers with a result in ``year`` (all drivers when None), by surname then id."""
    d = drivers.select("driver_id", "driver_ref", "forename", "surname", "nationality")
    if year is not None:
        d = d.join(_entered(results, races, year, "driver_id"), "driver_id", "left_semi")
    return d.orderBy("surname", "driver_id")


def season_constructors(constructors: DataFrame, results: DataFrame, races: DataFrame,
                        year: int | None = None) -> DataFrame:
    """Teams with a result in ``year``; all teams by name when None."""
    c = constructors.select("constructor_id", "constructor_ref", "name", "nationality")
    if year is None:
        return c.orderBy("name", "constructor_id")
    return c.join(_entered(results, races, year, "constructor_id"), "constructor_id", "left_semi")


def driver_lookup(results: DataFrame, drivers: DataFrame, unknown: str = "Unknown") -> DataFrame:
    """Display name for each distinct driver id in results; ``Unknown`` when not in drivers."""
    ids = results.select("driver_id").distinct()
    names = drivers.select("driver_id", full_name(F.col("forename"), F.col("surname")).alias("name"))
    return (ids.join(names, "driver_id", "left")
            .select("driver_id", F.coalesce("name", F.lit(unknown)).alias("driver_name")))


def race_laps(lap_times: DataFrame, drivers: DataFrame, race_id: int | None = None) -> DataFrame:
    """Laps of one race (every race when None) with surnames, by lap then lap time."""
    laps = lap_times if race_id is None else lap_times.where(F.col("race_id") == race_id)
    return (laps.join(drivers.select("driver_id", "surname"), "driver_id")
            .orderBy("race_id", "lap", F.asc_nulls_last("milliseconds"), "lap_time_id")
            .select("lap_time_id", "lap", "driver_id", "surname", "position", "milliseconds"))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the given tables, one row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def circuit_geography(circuits: DataFrame) -> DataFrame:
    return circuits.select("circuit_id", "name",
                           F.coalesce("longitude", F.lit(0.0)).alias("longitude"),
                           F.coalesce("latitude", F.lit(0.0)).alias("latitude"),
                           F.coalesce("altitude", F.lit(0)).alias("altitude"))


def race_start_times(races: DataFrame, default_time: str = "12:00:00Z") -> DataFrame:
    """UTC start timestamp per race from its date and ``HH:MM:SS[Z]`` time string."""
    t = F.coalesce(F.col("time"), F.lit(default_time))
    pat = r"^(\d{2}):(\d{2}):(\d{2})Z?$"
    ok = t.rlike(pat)
    hh, mm, ss = (F.regexp_extract(t, pat, i).try_cast("int") for i in (1, 2, 3))
    start = F.make_timestamp(F.year("date"), F.month("date"), F.dayofmonth("date"), hh, mm,
                             ss.cast("decimal(16,6)"), F.lit("UTC"))
    valid = ok & (hh < 24) & (mm < 60) & (ss < 60)
    return races.select("race_id", F.when(valid, start).alias("race_start"))


def race_wet_flags(weather: DataFrame, races: DataFrame) -> DataFrame:
    """Per race: distinct weather samples, whether any had rainfall, mean temperatures."""
    w = (weather.distinct().groupBy("race_id")
         .agg(F.count(F.lit(1)).alias("samples"),
              F.coalesce(F.bool_or(F.col("rainfall")), F.lit(False)).alias("wet"),
              F.avg("air_temp").alias("air_temp_avg"),
              F.avg("track_temp").alias("track_temp_avg")))
    return (races.select("race_id").join(w, "race_id", "left")
            .select("race_id", F.coalesce("samples", F.lit(0)).cast("long").alias("samples"),
                    F.coalesce("wet", F.lit(False)).alias("wet"), "air_temp_avg", "track_temp_avg"))


def wet_races(weather: DataFrame) -> DataFrame:
    """race_id and wet flag: true when any weather row of the race has rainfall."""
    return (weather.groupBy("race_id")
            .agg(F.coalesce(F.bool_or(F.col("rainfall")), F.lit(False)).alias("wet")))
