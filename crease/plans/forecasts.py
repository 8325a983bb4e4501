"""Models learned from the feed with Spark ML: the chance a chase succeeds, the final
first-innings total, and team strength over time.

Features are built with DataFrame expressions (windows per innings, aggregates per
match); fitting and scoring run as distributed Spark ML jobs. Matches are split by
date: those before the cut-off train the model, later ones are only scored.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.dates import iso_date
from crease.plans.scorecards import CHASE_COLUMNS, chase_states, latest_deliveries
from crease.sources.scratch import Scratch

# Matches dated before this day train the models; later matches are scored.
TEST_FROM = dt.date(2023, 1, 1)
# Overs of the first innings seen before a first-innings total is predicted.
FIRST_OVERS_SEEN = 10


# What tells whether a match is eligible.
MATCH_COLUMNS = ["dates_1", "match_result", "method"]


def match_date_and_specials() -> dict[str, F.Column]:
    """Aggregates over the deliveries of a match: its date (the earliest if rows disagree) and
    how many rows record a special result (tie, no result, D/L)."""
    return {"match_date": F.min(iso_date("dates_1")), "specials": F.count("match_result") + F.count("method")}


def eligible(matches: DataFrame) -> DataFrame:
    """The rows of matches with a parseable date and no special result on any row, each with
    whether it is a test match."""
    return (matches.filter(F.col("match_date").isNotNull() & (F.col("specials") == 0))
            .withColumn("is_test", F.col("match_date") >= F.lit(TEST_FROM)))


CHASE_FEATURES = ["runs_needed", "balls_left", "wickets_lost", "required_rate", "wickets_left_ratio",
                  "need_per_wicket"]


def chase_features(raw: DataFrame) -> DataFrame:
    s = eligible(chase_states(latest_deliveries(raw, CHASE_COLUMNS + MATCH_COLUMNS), **match_date_and_specials()))
    balls = F.greatest(F.col("balls_left"), F.lit(1)).cast("double")
    return s.select(
        "match_id", "over_number", "delivery_number", "is_test",
        F.col("runs_needed").cast("double").alias("runs_needed"),
        F.col("balls_left").cast("double").alias("balls_left"),
        F.col("wickets_lost").cast("double").alias("wickets_lost"),
        (F.col("runs_needed") * 6.0 / balls).alias("required_rate"),
        ((F.lit(10) - F.col("wickets_lost")) / 10.0).alias("wickets_left_ratio"),
        (F.col("runs_needed") / F.greatest(F.lit(10) - F.col("wickets_lost"), F.lit(1))).alias("need_per_wicket"),
        (F.col("chase_runs") >= F.col("target")).cast("double").alias("label"))


def fit_chase_model(features: DataFrame):
    train = features.filter(~F.col("is_test"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=CHASE_FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.0),
    ])
    return pipeline.fit(train)


def chase_win_model(raw: DataFrame, model_path: str | None = None) -> DataFrame:
    """Win probability of the chasing side before each delivery of the test chases. Features
    are stored, as fitting and scoring both read them."""
    feats = Scratch(raw.sparkSession).store(chase_features(raw))
    model = fit_chase_model(feats)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(feats.filter(F.col("is_test")))
    return scored.select("match_id", "over_number", "delivery_number",
                         vector_to_array("probability")[1].alias("win_probability"))


STATED_FEATURES = ["runs_needed", "balls_left", "required_rate", "runs_per_root_ball"]


def _stated_features(rows: DataFrame) -> DataFrame:
    """Features of a chase from what the feed states before a delivery."""
    runs, balls = F.col("target_remaining").cast("double"), F.greatest("balls_remaining", F.lit(1)).cast("double")
    balls = F.when(F.col("balls_remaining").isNotNull(), balls)
    values = [runs, balls, runs * 6 / balls, runs / F.sqrt(balls)]
    return rows.withColumns(dict(zip(STATED_FEATURES, values)))


def fit_stated_chances(raw: DataFrame, model_path: str) -> PipelineModel:
    """Learn a chasing side's chance from the runs and balls that the feed states to be left,
    store the model and return it read back. Matches with a special result are left out. A
    delivery without these figures is later scored as one of an average chase."""
    d = latest_deliveries(raw.filter(F.col("innings").isin(1, 2)),
                          ["runs_total", "target_remaining", "balls_remaining", "match_result", "method"])
    first, second = (F.sum(F.when(F.col("innings") == i, F.col("runs_total"))) for i in (1, 2))
    matches = d.groupBy("match_id").agg((second > first).cast("double").alias("label"),
                                        (F.count("match_result") + F.count("method")).alias("special"))
    rows = d.filter(F.col("innings") == 2).join(matches.filter("special = 0 AND label IS NOT NULL"), "match_id")
    filled = [f"{name}_filled" for name in STATED_FEATURES]
    Pipeline(stages=[
        Imputer(inputCols=STATED_FEATURES, outputCols=filled),
        VectorAssembler(inputCols=filled, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100),
    ]).fit(Scratch(raw.sparkSession).store(_stated_features(rows).select(*STATED_FEATURES, "label"))).write().overwrite().save(model_path)
    return PipelineModel.load(model_path)


def stated_chances(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` of chases with the chance to win before each delivery, whatever came of it."""
    return model.transform(_stated_features(rows)).select(
        *rows.columns, vector_to_array("probability")[1].alias("win_probability"))


# Each further wicket costs more runs than the one before, hence the square.
FIRST_INNINGS_FEATURES = ["runs_at_cut", "wickets_at_cut", "wickets_squared"]


def first_innings_features(raw: DataFrame) -> DataFrame:
    d = latest_deliveries(raw, ["runs_total", "wicket_kind", *MATCH_COLUMNS])
    first = F.col("innings") == 1
    seen = first & (F.col("over_number") < FIRST_OVERS_SEEN)
    g = d.groupBy("match_id").agg(
        F.sum(F.when(seen, F.col("runs_total"))).alias("runs_at_cut"),
        F.count_if(seen & F.col("wicket_kind").isNotNull()).alias("wickets_at_cut"),
        F.sum(F.when(first, F.col("runs_total"))).alias("total"),
        F.max(F.when(first, F.col("over_number"))).alias("last_over"),
        *[value.alias(name) for name, value in match_date_and_specials().items()])
    g = eligible(g.filter(F.col("last_over") >= FIRST_OVERS_SEEN))
    return g.select("match_id", "is_test",
                    F.coalesce(F.col("runs_at_cut"), F.lit(0)).cast("double").alias("runs_at_cut"),
                    F.col("wickets_at_cut").cast("double").alias("wickets_at_cut"),
                    F.pow("wickets_at_cut", F.lit(2)).alias("wickets_squared"),
                    F.col("total").cast("double").alias("label"))


def first_innings_total_model(raw: DataFrame, model_path: str | None = None) -> DataFrame:
    """Predicted first-innings total of each test match from its first ten overs. The loss
    is linear for large errors, so a few collapses do not pull every prediction down."""
    feats = Scratch(raw.sparkSession).store(first_innings_features(raw))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FIRST_INNINGS_FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", loss="huber", maxIter=200),
    ])
    model = pipeline.fit(feats.filter(~F.col("is_test")))
    if model_path:
        model.write().overwrite().save(model_path)
    return (model.transform(feats.filter(F.col("is_test")))
            .select("match_id", F.col("prediction").alias("predicted_total")))


# Elo-like points per unit of log-odds, so a 400-point gap means 10:1 odds.
RATING_SCALE = 400.0 / math.log(10.0)
# Days after which a result counts half.
HALF_LIFE = 365
# Wins and losses that every team starts with, so that few results give no extreme rating.
STARTING_RESULTS = 2.0


def team_strength_ratings(raw: DataFrame) -> DataFrame:
    """Each team's strength after every day it played, from decided matches up to that day.

    A team's record is the log-odds of its wins to its losses, where older results count
    less. Its rating adds the average record that its opponents had before they met, so wins
    over strong sides count for more. Later matches never change an earlier rating. Matches
    without a date, a winner or two different teams do not count.
    (team, match_date, matches, wins, rating); matches and wins so far"""
    m = raw.groupBy("match_id").agg(F.min(iso_date("dates_1")).alias("match_date"),
                                    *[F.min(c).alias(c) for c in ("team_1", "team_2", "winner")])
    m = m.filter(F.col("match_date").isNotNull() & (F.col("team_1") != F.col("team_2"))
                 & F.col("winner").isin(F.col("team_1"), F.col("team_2")))
    sides = m.select("match_date", "winner", F.inline(F.array(
        F.struct(F.col("team_1").alias("team"), F.col("team_2").alias("opponent")),
        F.struct(F.col("team_2").alias("team"), F.col("team_1").alias("opponent")))))
    # Weights grow by date instead of shrinking by age, so one running sum serves every day.
    weight = F.pow(F.lit(2.0), F.datediff("match_date", F.lit("2000-01-01").cast("date")) / HALF_LIFE)
    pairs = sides.groupBy("team", "opponent", "match_date").agg(
        F.count(F.lit(1)).alias("played"), F.count_if(F.col("winner") == F.col("team")).alias("won"))
    days = pairs.groupBy("team", "match_date").agg(F.sum("played").alias("played"), F.sum("won").alias("won"))
    so_far = Window.partitionBy("team").orderBy("match_date").rowsBetween(Window.unboundedPreceding, 0)
    won = F.sum(F.col("won") * weight).over(so_far) / weight
    lost = F.sum((F.col("played") - F.col("won")) * weight).over(so_far) / weight
    records = days.select("team", "match_date", F.sum("played").over(so_far).alias("matches"),
                          F.sum("won").over(so_far).alias("wins"),
                          F.log((won + STARTING_RESULTS) / (lost + STARTING_RESULTS)).alias("record"))
    before = records.select(F.col("team").alias("opponent"), "match_date", F.coalesce(
        F.lag("record").over(Window.partitionBy("team").orderBy("match_date")), F.lit(0.0)).alias("met"))
    schedule = pairs.join(before, ["opponent", "match_date"]).groupBy("team", "match_date").agg(
        F.sum(F.col("met") * F.col("played")).alias("met"), F.sum("played").alias("played"))
    faced = F.sum(F.col("met") * weight).over(so_far) / F.sum(F.col("played") * weight).over(so_far)
    return records.join(schedule.select("team", "match_date", faced.alias("faced")), ["team", "match_date"]).select(
        "team", "match_date", "matches", "wins", ((F.col("record") + F.col("faced")) * RATING_SCALE).alias("rating"))
