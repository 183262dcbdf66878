"""The championship table after every race of a season."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.analytics import latest_results

SEASON = ["series_id", "year"]


def season_totals(results: DataFrame, races: DataFrame) -> DataFrame:
    """One row per race and driver who has raced that season: points, wins and the points of each race so far.

    A season is one (series_id, year).  A driver who misses races keeps their
    totals: each of their rows is repeated up to the race before their next, so
    no grid of all drivers and races is formed.
    """
    placed = latest_results(results, ["position", "points"]).join(races.select("race_id", *SEASON, "round"), "race_id")
    held = placed.select(*SEASON, "round", "race_id").distinct()
    numbered = held.withColumn("number", F.row_number().over(Window.partitionBy(*SEASON).orderBy("round", "race_id")))
    numbered = numbered.withColumn("last_number", F.max("number").over(Window.partitionBy(*SEASON)))

    career = Window.partitionBy(*SEASON, "driver_id").orderBy("number")
    so_far = career.rowsBetween(Window.unboundedPreceding, 0)
    points = F.coalesce("points", F.lit(0.0))
    totals = placed.join(numbered.select("race_id", "number", "last_number"), "race_id").select(
        *SEASON, "driver_id", "number", F.sum(points).over(so_far).alias("total_points"), F.collect_list(points).over(so_far).alias("scores"),
        F.sum(F.when(F.col("position") == 1, 1).otherwise(0)).over(so_far).alias("wins"), F.coalesce(F.lead("number").over(career) - 1, "last_number").alias("until"))
    totals = totals.withColumn("number", F.explode(F.sequence("number", "until"))).drop("until")
    return totals.join(numbered.drop("last_number"), [*SEASON, "number"]).drop("number")


def championship_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    """The championship after every race: each driver's totals so far, standing, and gap to the leader."""
    race = Window.partitionBy("race_id")
    return season_totals(results, races).select(
        *SEASON, "round", "race_id", "driver_id", "total_points", "wins", F.rank().over(race.orderBy(F.desc("total_points"))).alias("standing"),
        (F.max("total_points").over(race) - F.col("total_points")).alias("gap_to_leader"))


POINT_STEPS = 100


def title_chances(scores: list[np.ndarray], races_left: int) -> np.ndarray:
    """Each driver's chance to end with no one above them, if every race left repeats one of their own scores, each as likely.

    Exact for points of up to two decimals: the sums of the races left are
    convolved on a grid of whole steps, and drivers are independent.
    """
    points = [np.rint(np.asarray(s) * POINT_STEPS).astype(np.int64) for s in scores]
    step = max(1, int(np.gcd.reduce(np.concatenate(points))))
    points = [p // step for p in points]
    starts = np.array([p.sum() + races_left * p.min() for p in points])
    sums = []
    for p in points:
        once = np.bincount(p - p.min()) / len(p)
        size = races_left * (len(once) - 1) + 1
        chance = np.fft.irfft(np.fft.rfft(once, 2 * size) ** races_left, 2 * size)[:size] if size > 1 else np.ones(1)
        sums.append(np.maximum(chance, 0))
    starts -= starts.min()
    width = max(a + len(s) for a, s in zip(starts, sums))
    exactly = np.array([np.pad(s, (a, width - a - len(s))) for a, s in zip(starts, sums)])
    at_most, one = np.cumsum(exactly, axis=1), np.ones((1, width))
    others = np.vstack([one, np.cumprod(at_most[:-1], axis=0)]) * np.vstack([np.cumprod(at_most[:0:-1], axis=0)[::-1], one])
    return np.minimum((exactly * others).sum(axis=1), 1.0)


def title_odds(results: DataFrame, races: DataFrame) -> DataFrame:
    """After every race, each driver's chance of the championship if the season goes on like their races so far.

    Drivers level at the top all count as champions.  A task forecasts one race
    at a time, which has as many rows as the season has drivers.
    """
    later = Window.partitionBy(*SEASON).orderBy(F.desc("round"), F.desc("race_id"))
    calendar = races.select("race_id", (F.row_number().over(later) - 1).alias("races_left"))
    columns = [*SEASON, "round", "race_id", "driver_id", "races_left"]
    table = season_totals(results, races).join(calendar, "race_id").select(*columns, "scores")

    def forecast(race: pd.DataFrame) -> pd.DataFrame:
        return race[columns].assign(title_chance=title_chances(list(race.scores), int(race.races_left.iloc[0])))

    kinds = dict(table.dtypes)
    return table.groupBy("race_id").applyInPandas(forecast, ", ".join(f"{c} {kinds[c]}" for c in columns) + ", title_chance double")
