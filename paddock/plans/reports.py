"""Season reports and lookups over a store of racing tables.

Each job takes (spark, root), reads the tables it needs below ``root`` and
returns a lazy DataFrame.  The SQL constants beside them state the same
results in plain SQL over tables registered under their own names; tests
compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import analytics as A
from paddock.operators import championship as CH
from paddock.sources.tables import Tables

LATEST_RESULTS_SQL = """
latest AS (
  SELECT * FROM results
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY result_id DESC) = 1
)"""


def driver_standings(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.driver_standings(t.results, t.races, t.drivers, t.constructors)


DRIVER_STANDINGS_SQL = f"""
WITH {LATEST_RESULTS_SQL}
SELECT ra.year, l.driver_id, d.forename || ' ' || d.surname AS driver_name, c.name AS constructor_name,
       coalesce(sum(l.points), 0)::DOUBLE AS total_points,
       count(*) FILTER (WHERE l.position = 1)::BIGINT AS wins,
       count(*) FILTER (WHERE l.position <= 3)::BIGINT AS podiums,
       avg(l.position_order)::DOUBLE AS avg_finish_position,
       count(*)::BIGINT AS races_completed
FROM latest l JOIN races ra ON ra.race_id = l.race_id
JOIN drivers d ON d.driver_id = l.driver_id
JOIN constructors c ON c.constructor_id = l.constructor_id
GROUP BY ra.year, l.driver_id, d.forename, d.surname, c.name
ORDER BY ra.year, total_points DESC, l.driver_id
"""


def constructor_standings(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.constructor_standings(t.results, t.races, t.constructors)


CONSTRUCTOR_STANDINGS_SQL = f"""
WITH {LATEST_RESULTS_SQL}
SELECT ra.year, l.constructor_id, any_value(c.name) AS constructor_name,
       coalesce(sum(l.points), 0)::DOUBLE AS total_points,
       count(*) FILTER (WHERE l.position = 1)::BIGINT AS wins,
       count(DISTINCT l.driver_id)::BIGINT AS drivers_used
FROM latest l JOIN races ra ON ra.race_id = l.race_id
JOIN constructors c ON c.constructor_id = l.constructor_id
GROUP BY ra.year, l.constructor_id
"""


def races_per_season(spark: SparkSession, root: str) -> DataFrame:
    return A.races_per_season(Tables(spark, root).races)


RACES_PER_SEASON_SQL = "SELECT year, count(*)::BIGINT AS race_count FROM races GROUP BY year ORDER BY year"


def points_per_season(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.points_per_season(t.results, t.races, t.drivers, t.constructors)


POINTS_PER_SEASON_SQL = f"""
WITH {LATEST_RESULTS_SQL}
SELECT ra.year, sum(l.points)::DOUBLE AS total_points
FROM latest l JOIN races ra ON ra.race_id = l.race_id
JOIN drivers d ON d.driver_id = l.driver_id
JOIN constructors c ON c.constructor_id = l.constructor_id
GROUP BY ra.year ORDER BY ra.year
"""


def season_top_drivers(spark: SparkSession, root: str, from_year: int = 2021) -> DataFrame:
    t = Tables(spark, root)
    return A.season_top_drivers(t.results, t.races, t.drivers, from_year=from_year)


SEASON_TOP_DRIVERS_SQL = f"""
WITH {LATEST_RESULTS_SQL},
totals AS (
  SELECT ra.year, l.driver_id, any_value(d.surname) AS surname, sum(l.points)::DOUBLE AS total_points
  FROM latest l JOIN races ra ON ra.race_id = l.race_id JOIN drivers d ON d.driver_id = l.driver_id
  WHERE ra.year >= 2021 GROUP BY ra.year, l.driver_id
)
SELECT year, rank::INTEGER AS rank, driver_id, surname, total_points FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_points DESC NULLS LAST, driver_id) AS rank
  FROM totals) WHERE rank <= 5 ORDER BY year, rank
"""


def top_nationalities(spark: SparkSession, root: str) -> DataFrame:
    return A.top_nationalities(Tables(spark, root).drivers)


TOP_NATIONALITIES_SQL = """
SELECT nationality, count(*)::BIGINT AS driver_count FROM drivers WHERE nationality IS NOT NULL
GROUP BY nationality ORDER BY driver_count DESC, nationality LIMIT 15
"""


def race_calendar(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    t = Tables(spark, root)
    return A.race_calendar(t.races, t.circuits, year)


RACE_CALENDAR_SQL = """
SELECT r.race_id, r.series_id, r.year, r.round, r.name, r.date, c.name AS circuit_name, c.country
FROM races r JOIN circuits c ON c.circuit_id = r.circuit_id
ORDER BY r.year DESC, r.round, r.series_id, r.race_id
"""


def season_drivers(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    t = Tables(spark, root)
    return A.season_drivers(t.drivers, t.results, t.races, year)


SEASON_DRIVERS_SQL = """
SELECT driver_id, driver_ref, forename, surname, nationality FROM drivers ORDER BY surname, driver_id
"""


def season_constructors(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    t = Tables(spark, root)
    return A.season_constructors(t.constructors, t.results, t.races, year)


SEASON_CONSTRUCTORS_SQL = """
SELECT constructor_id, constructor_ref, name, nationality FROM constructors ORDER BY name, constructor_id
"""


def driver_lookup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.driver_lookup(t.results, t.drivers)


DRIVER_LOOKUP_SQL = """
SELECT r.driver_id, coalesce(d.forename || ' ' || d.surname, 'Unknown') AS driver_name
FROM (SELECT DISTINCT driver_id FROM results) r LEFT JOIN drivers d ON d.driver_id = r.driver_id
"""


def race_laps(spark: SparkSession, root: str, race_id: int | None = None) -> DataFrame:
    t = Tables(spark, root)
    return A.race_laps(t.lap_times, t.drivers, race_id)


RACE_LAPS_SQL = """
SELECT l.lap_time_id, l.lap, l.driver_id, d.surname, l.position, l.milliseconds
FROM lap_times l JOIN drivers d ON d.driver_id = l.driver_id
ORDER BY l.race_id, l.lap, l.milliseconds NULLS LAST, l.lap_time_id
"""


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.table_counts({n: t[n].select() for n in ("races", "drivers", "constructors", "results")})


TABLE_COUNTS_SQL = """
SELECT 'races' AS table_name, count(*)::BIGINT AS row_count FROM races
UNION ALL SELECT 'drivers', count(*) FROM drivers
UNION ALL SELECT 'constructors', count(*) FROM constructors
UNION ALL SELECT 'results', count(*) FROM results
"""


def circuit_geography(spark: SparkSession, root: str) -> DataFrame:
    return A.circuit_geography(Tables(spark, root).circuits)


CIRCUIT_GEOGRAPHY_SQL = """
SELECT circuit_id, name, coalesce(longitude, 0)::DOUBLE AS longitude, coalesce(latitude, 0)::DOUBLE AS latitude,
       coalesce(altitude, 0)::INTEGER AS altitude FROM circuits
"""


def race_start_times(spark: SparkSession, root: str) -> DataFrame:
    return A.race_start_times(Tables(spark, root).races)


RACE_START_TIMES_SQL = """
SELECT race_id,
  CASE WHEN regexp_full_match(coalesce(time, '12:00:00Z'), '\\d{2}:\\d{2}:\\d{2}Z?')
       THEN try_cast(CAST(date AS VARCHAR) || ' ' || replace(coalesce(time, '12:00:00Z'), 'Z', '') AS TIMESTAMP)
  END AS race_start
FROM races
"""


def race_wet_flags(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.race_wet_flags(t.weather, t.races)


RACE_WET_FLAGS_SQL = """
WITH w AS (SELECT DISTINCT * FROM weather)
SELECT r.race_id, count(w.race_id)::BIGINT AS samples, coalesce(bool_or(w.rainfall), false) AS wet,
       avg(w.air_temp) AS air_temp_avg, avg(w.track_temp) AS track_temp_avg
FROM races r LEFT JOIN w ON w.race_id = r.race_id GROUP BY r.race_id
"""


def championship_progression(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return CH.championship_progression(t.results, t.races)


CHAMPIONSHIP_PROGRESSION_SQL = f"""
WITH {LATEST_RESULTS_SQL},
r AS (SELECT ra.series_id, ra.year, ra.round, l.* FROM latest l JOIN races ra USING (race_id)),
held AS (SELECT DISTINCT series_id, year, round, race_id FROM r),
t AS (SELECT h.series_id, h.year, h.round, h.race_id, r.driver_id, sum(coalesce(r.points, 0))::DOUBLE AS total_points,
             count(*) FILTER (WHERE r.position = 1)::BIGINT AS wins
      FROM held h JOIN r ON r.series_id = h.series_id AND r.year = h.year AND (r.round, r.race_id) <= (h.round, h.race_id) GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY race_id ORDER BY total_points DESC)::INT AS standing,
       max(total_points) OVER (PARTITION BY race_id) - total_points AS gap_to_leader FROM t"""


def title_odds(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's chance of the championship after every race."""
    t = Tables(spark, root)
    return CH.title_odds(t.results, t.races)

