"""A chess-style rating of sides, updated once a year.

All matches of a year use the ratings held before it, so a year is one
distributed join and aggregate, and only the years follow one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_dir
from .history import MATCH_KEYS

START = 1500.0
MAX_GAIN = 32.0  # most points that one match can move
YEAR_GAIN = 700.0  # most points that one year can move


def rated_matches(weighted_results: DataFrame) -> DataFrame:
    """(year, winner, loser) of each match with exactly one winning and one losing name."""
    def name(role: str, pick):
        return pick(F.when(F.col("participant_role") == role, F.col("wrestler_name")))

    known = weighted_results.dropna(subset=MATCH_KEYS)
    sides = known.groupBy(*MATCH_KEYS).agg(name("winner", F.min).alias("winner"), name("winner", F.max).alias("_w"),
                                           name("loser", F.min).alias("loser"), name("loser", F.max).alias("_l"))
    clear = sides.filter((F.col("winner") == F.col("_w")) & (F.col("loser") == F.col("_l")) & (F.col("winner") != F.col("loser")))
    return clear.select(F.col("event_year").try_cast("int").alias("year"), "winner", "loser").dropna()


def participant_rating_by_year(weighted_results: DataFrame) -> DataFrame:
    """One row per name and year with a rated match: its matches of that year and its rating after it."""
    spark = weighted_results.sparkSession
    folder = scratch_dir(spark, "ratings")
    rated_matches(weighted_results).write.partitionBy("year").parquet(f"{folder}/matches")
    matches = spark.read.schema("winner string, loser string, year int").parquet(f"{folder}/matches")
    schema = "wrestler_name string, event_year int, rating double, n_rated bigint"
    ratings = spark.createDataFrame([], schema)
    years = sorted(r.year for r in matches.select("year").distinct().collect())  # as many as the calendar has
    for year in years:
        held = ratings.select("wrestler_name", "rating")
        games = matches.filter(F.col("year") == year)
        for side in ("winner", "loser"):
            games = games.join(held.toDF(side, f"r_{side}"), side, "left").fillna(START, [f"r_{side}"])
        gain = 1 - 1 / (1 + F.pow(F.lit(10.0), (F.col("r_loser") - F.col("r_winner")) / 400))
        scores = games.select(F.inline(F.array(
            F.struct(F.col("winner").alias("wrestler_name"), F.col("r_winner").alias("rating"), gain.alias("score")),
            F.struct(F.col("loser").alias("wrestler_name"), F.col("r_loser").alias("rating"), (-gain).alias("score")))))
        # All rows of a name carry the same rating: the one held before this year.
        totals = ratings.drop("n_rated").unionByName(scores, allowMissingColumns=True).groupBy("wrestler_name").agg(
            F.max("event_year").alias("last"), F.max("rating").alias("held"), F.sum("score").alias("score"), F.count("score").alias("n_rated"))
        played = F.col("n_rated") > 0
        k = F.least(F.lit(MAX_GAIN), YEAR_GAIN / F.greatest("n_rated", F.lit(1)))
        totals.select("wrestler_name", F.when(played, year).otherwise(F.col("last")).alias("event_year"),
                      F.when(played, F.col("held") + k * F.col("score")).otherwise(F.col("held")).alias("rating"),
                      "n_rated").write.parquet(f"{folder}/ratings/after={year}")
        ratings = spark.read.schema(schema).parquet(f"{folder}/ratings/after={year}")
    if not years:
        return ratings
    return spark.read.schema(f"{schema}, after int").parquet(f"{folder}/ratings").filter("event_year = after").drop("after")
