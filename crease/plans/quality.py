"""Data-quality reports over the feed and the models built from it.

Each report lists offending keys or rows; an empty report is a pass. They answer the
questions a broken load raises: repeated or conflicting deliveries, matches whose
attributes split, names that cannot be resolved, hash keys that collide, dates that do
not parse, and feeds that break the batting-order assumption.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.cricket import team_of_batter
from crease.functions.dates import date_key, iso_date
from crease.functions.keys import row_digest
from crease.operators.checks import check_unique
from crease.operators.components import components_by_shared_value
from crease.operators.unpivot import unpivot_entities
from crease.plans.dimensions import event_id, venue_id
from crease.plans.facts import PLAYER_ROLES, batting_and_bowling_team, name_index
from crease.plans.scorecards import DELIVERY_KEY, INNINGS_BALLS, latest_deliveries
from crease.sources.feed import ROSTER_NAME_COLUMNS, RAW_SCHEMA

EXAMPLE_MODELS = ["first", "second"]


def starter_models(ids: DataFrame) -> DataFrame:
    """The two starter models: every id row as "first", the rows with id 1 as "second"."""
    first = ids.select(F.lit("first").alias("model"), F.col("id").cast("long").alias("id"))
    second = (ids.filter(F.col("id") == 1)
              .select(F.lit("second").alias("model"), F.col("id").cast("long").alias("id")))
    return first.unionByName(second)


def data_tests(ids: DataFrame) -> DataFrame:
    """unique and not_null on ``id`` of both starter models, with failure counts."""
    models = starter_models(ids)
    per_value = models.groupBy("model", "id").agg(F.count(F.lit(1)).alias("n"))
    per_model = per_value.groupBy("model").agg(
        F.count_if(F.col("id").isNotNull() & (F.col("n") > 1)).alias("unique"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("not_null"))
    # Every model has a row even when it selects nothing.
    names = ids.sparkSession.createDataFrame([(m,) for m in EXAMPLE_MODELS], "model string")
    per_model = names.join(per_model, "model", "left")
    tests = per_model.select("model", F.inline(F.array(
        F.struct(F.lit("unique").alias("test"), F.coalesce("unique", F.lit(0)).cast("long").alias("failures")),
        F.struct(F.lit("not_null").alias("test"), F.coalesce("not_null", F.lit(0)).cast("long").alias("failures")))))
    return tests.select("model", F.lit("id").alias("column_name"), "test", "failures",
                        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))


def key_uniqueness_checks(fact: DataFrame, events: DataFrame, matches: DataFrame,
                          players: DataFrame) -> DataFrame:
    """Repeated values of the stated keys, and printed names shared by several IDs."""
    checks = [
        ("fct_deliveries", "delivery_key", fact),
        ("dim_events", "event_id", events),
        ("dim_matches", "match_id", matches),
        ("dim_players", "player_id", players),
        ("dim_players", "player_name", players.filter(F.col("player_id") != F.col("player_name"))),
    ]
    parts = [check_unique(df.select(col), col).select(
        F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
        F.col(col).cast("string").alias("value"), "occurrences") for table, col, df in checks]
    return reduce(DataFrame.unionByName, parts)


NOT_NULL_FACT_COLUMNS = ["event_id", "match_date_key", "venue_id", "batting_team_id",
                         "bowling_team_id", "batter_id", "bowler_id", "non_striker_id"]


def not_null_checks(stg: DataFrame, players: DataFrame) -> DataFrame:
    """NULL counts of the fact's key columns, from a single pass over the staged rows.

    Rows are counted per column and printed name first. Names then resolve as in the fact, on
    that small result, so no delivery is joined."""
    batting, bowling = batting_and_bowling_team()
    keys = {"event_id": event_id(), "match_date_key": date_key("match_date"), "venue_id": venue_id(),
            "batting_team_id": batting, "bowling_team_id": bowling}
    roles = {player: name for name, player in PLAYER_ROLES if player in NOT_NULL_FACT_COLUMNS}
    values = F.array(
        *[F.struct(F.lit(c).alias("key"), key.isNull().alias("missing"), F.lit(None).cast("string").alias("player_name"))
          for c, key in keys.items()],
        *[F.struct(F.lit(c).alias("key"), F.col("match_id").isNull().alias("missing"), F.col(name).alias("player_name"))
          for c, name in roles.items()])
    counts = (stg.select(F.inline(values)).groupBy("key", "missing", "player_name").agg(F.count(F.lit(1)).alias("n"))
              .join(name_index(players), "player_name", "left"))
    unresolved = F.col("missing") | F.col("key").isin(*roles) & F.col("player_id").isNull()

    def rows(condition: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")

    g = counts.agg(rows(F.col("key") == NOT_NULL_FACT_COLUMNS[0]).alias("total_rows"),
                   *[rows((F.col("key") == c) & unresolved).alias(c) for c in NOT_NULL_FACT_COLUMNS])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
                     for c in NOT_NULL_FACT_COLUMNS])
    return g.select(F.inline(rows), "total_rows")


def duplicate_delivery_report(raw: DataFrame) -> DataFrame:
    """Delivery keys with several rows: how many, and how many distinct versions. Rows are
    compared by a digest of all their columns, so only keys and digests are shuffled."""
    versions = (raw.dropna(subset=DELIVERY_KEY)
                .groupBy(*DELIVERY_KEY, row_digest(RAW_SCHEMA.names).alias("version"))
                .agg(F.count(F.lit(1)).alias("n")))
    return (versions.groupBy(*DELIVERY_KEY)
            .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("row_count") > 1)
            .select(*DELIVERY_KEY, "row_count", "versions",
                    (F.col("versions") > 1).alias("conflicting")))


def match_attribute_conflicts(matches: DataFrame) -> DataFrame:
    """Matches with several dimension rows and the columns whose values differ."""
    cols = [c for c in matches.columns if c != "match_id"]
    aggs = [F.count(F.lit(1)).alias("variants")]
    for c in cols:
        aggs += [F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi"),
                 F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"), F.count(c).alias(f"{c}__vals")]
    g = matches.groupBy("match_id").agg(*aggs).filter(F.col("variants") > 1)

    def differs(c):
        mixed_null = (F.col(f"{c}__nulls") > 0) & (F.col(f"{c}__vals") > 0)
        return mixed_null | (F.col(f"{c}__lo") != F.col(f"{c}__hi"))

    names = F.array(*[F.when(differs(c), F.lit(c)) for c in sorted(cols)])
    return g.select("match_id", "variants",
                    F.filter(names, lambda x: x.isNotNull()).alias("columns"))


def roster_pairs(raw: DataFrame) -> DataFrame:
    """Distinct (player_id, player_name) from the roster slots and the player of the
    match, both present."""
    slots = [(f"{c}_id", c) for c in ROSTER_NAME_COLUMNS] + [("player_of_match_id", "player_of_match")]
    return unpivot_entities(raw, ["player_id", "player_name"], slots,
                            required=["player_id", "player_name"])


def player_identity_components(raw: DataFrame) -> DataFrame:
    """Player IDs linked through shared printed names, grouped into identity clusters:
    each ID with the smallest ID of its cluster, the cluster's size and all its names."""
    pairs = roster_pairs(raw)
    labels = components_by_shared_value(pairs, "player_id", "player_name")
    labelled = pairs.join(labels, pairs.player_id == labels.node).select("label", "player_name")
    names = labelled.groupBy("label").agg(F.array_sort(F.collect_set("player_name")).alias("names"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_ids"))
    return (labels.join(sizes, "label").join(names, "label")
            .select(F.col("node").alias("player_id"), F.col("label").alias("component_id"),
                    "component_ids", "names"))


def shared_player_names(raw: DataFrame) -> DataFrame:
    """Printed names carried by two or more player IDs."""
    g = roster_pairs(raw).groupBy("player_name").agg(F.array_sort(F.collect_set("player_id")).alias("ids"))
    return g.select("player_name", "ids", F.size("ids").alias("id_count")).filter(F.col("id_count") > 1)


def player_spelling_variants(raw: DataFrame) -> DataFrame:
    """Player IDs printed under two or more spellings."""
    g = roster_pairs(raw).groupBy("player_id").agg(F.array_sort(F.collect_set("player_name")).alias("names"))
    return g.select("player_id", "names", F.size("names").alias("name_count")).filter(F.col("name_count") > 1)


def unresolved_fielders(raw: DataFrame, players: DataFrame) -> DataFrame:
    """Fielder names that match no player row, with how often and in how many matches
    they occur."""
    uses = (raw.select("match_id", F.explode(F.array("wicket_fielder_1", "wicket_fielder_2")).alias("fielder_name"))
            .filter(F.col("fielder_name").isNotNull())
            .groupBy("fielder_name", "match_id").agg(F.count(F.lit(1)).alias("n")))
    known = players.select(F.col("player_name").alias("fielder_name")).dropna().distinct()
    missing = uses.join(known, "fielder_name", "left_anti")
    return missing.groupBy("fielder_name").agg(F.sum("n").alias("occurrences"),
                                               F.count(F.lit(1)).alias("matches"))


MATCH_KEY_CODES = [("event", "event_id"), ("date", "match_date_key"), ("venue", "venue_id"),
                   ("team1", "team1_id"), ("team2", "team2_id")]


def unresolved_match_keys(matches: DataFrame) -> DataFrame:
    """Matches with an unresolved event, date, venue or team key on any of their rows."""
    codes = F.array(*[F.when(F.col(c).isNull(), F.lit(code)) for code, c in MATCH_KEY_CODES])
    d = matches.select("match_id", F.explode(codes).alias("code")).filter(F.col("code").isNotNull())
    return d.groupBy("match_id").agg(F.array_sort(F.collect_set("code")).alias("missing"))


def surrogate_key_collisions(events: DataFrame, venues: DataFrame, teams: DataFrame) -> DataFrame:
    """Hash keys standing for more than one natural key. Each dimension holds one row
    per distinct natural tuple, so a key with several rows is a collision."""
    parts = [
        ("events", events, "event_id"),
        ("venues", venues, "venue_id"),
        ("teams", teams, "team_id"),
    ]
    out = [df.groupBy(key).agg(F.count(F.lit(1)).alias("tuples")).filter(F.col("tuples") > 1)
           .select(F.lit(name).alias("dimension"), F.col(key).alias("key"), "tuples")
           for name, df, key in parts]
    return reduce(DataFrame.unionByName, out)


def bad_match_dates(raw: DataFrame) -> DataFrame:
    """(match, raw date text) pairs whose text is not an ISO calendar date."""
    return (raw.filter(iso_date("dates_1").isNull())
            .groupBy("match_id", "dates_1").agg(F.count(F.lit(1)).alias("row_count")))


def batting_side_check(raw: DataFrame) -> DataFrame:
    """Compare the assumed batting side of innings 1 and 2 with the side whose printed
    roster contains the batters."""
    inn = F.col("innings")
    d = raw.filter(inn.isin(1, 2))
    d = d.select("match_id", "innings",
                 F.when(inn == 1, F.col("team_1")).otherwise(F.col("team_2")).alias("assumed"),
                 team_of_batter().alias("supported"))
    keys = ["match_id", "innings"]
    innings = d.select(*keys).distinct()
    # Assumed side: the name on most rows of the innings (ties: smallest name).
    assumed = (d.groupBy(*keys, "assumed").agg(F.count(F.lit(1)).alias("n"))
               .groupBy(*keys).agg(F.min(F.struct((-F.col("n")).alias("n"), F.col("assumed").alias("t")))
                                   .alias("best"))
               .select(*keys, F.col("best.t").alias("assumed_team")))
    # Roster side: the name supported by most rows, NULL on a tie.
    votes = (d.filter(F.col("supported").isNotNull())
             .groupBy(*keys, "supported").agg(F.count(F.lit(1)).alias("n")))
    top = F.max("n").over(Window.partitionBy(*keys))
    votes = votes.withColumn("top", top).filter(F.col("n") == F.col("top"))
    roster = (votes.groupBy(*keys).agg(F.count(F.lit(1)).alias("leaders"), F.min("supported").alias("t"))
              .select(*keys, F.when(F.col("leaders") == 1, F.col("t")).alias("roster_team")))
    out = innings.join(assumed, keys, "left").join(roster, keys, "left")
    return out.select(*keys, "assumed_team", "roster_team",
                      F.when(F.col("roster_team").isNotNull(),
                             F.col("assumed_team") == F.col("roster_team")).alias("agrees"))


def incomplete_chases(raw: DataFrame) -> DataFrame:
    """Second innings that stop short of the target, the balls and the wickets with no
    recorded result, a sign that deliveries are missing from the feed."""
    d = latest_deliveries(raw, ["runs_total", "wicket_kind", "extras_wides", "extras_noballs",
                                "match_result", "method"])
    inn = F.col("innings")
    legal = F.col("extras_wides").isNull() & F.col("extras_noballs").isNull()
    g = d.groupBy("match_id").agg(
        (F.sum(F.when(inn == 1, F.col("runs_total"))) + 1).alias("target"),
        F.coalesce(F.sum(F.when(inn == 2, F.col("runs_total"))), F.lit(0)).cast("long").alias("runs"),
        F.count_if((inn == 2) & legal).alias("legal_balls"),
        F.count_if((inn == 2) & F.col("wicket_kind").isNotNull()).alias("wickets"),
        F.max(F.when(inn == 2, F.col("over_number"))).alias("last_over"),
        F.count_if(inn == 2).alias("chase_rows"),
        F.count(F.col("match_result")).alias("results"),
        F.count(F.col("method")).alias("methods"))
    cond = ((F.col("results") == 0) & (F.col("methods") == 0) & (F.col("chase_rows") > 0)
            & (F.col("legal_balls") < INNINGS_BALLS) & (F.col("wickets") < 10)
            & (F.col("runs") < F.col("target")))
    return g.filter(cond).select("match_id", "target", "runs", "legal_balls", "wickets", "last_over")


def load_monitoring(feed: DataFrame) -> DataFrame:
    """Per load day: rows, late rows, rows repeating an earlier-loaded key, matches."""
    d = feed.select(*DELIVERY_KEY, "loaded_at", iso_date("dates_1").alias("match_date"))
    first = d.groupBy(*DELIVERY_KEY).agg(F.min("loaded_at").alias("first_loaded"))
    d = d.join(first, DELIVERY_KEY)
    load_date = F.to_date("loaded_at")
    return (d.groupBy(load_date.alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("match_date").isNotNull()
                   & (F.datediff(F.to_date("loaded_at"), F.col("match_date")) > 2)).alias("late_rows"),
        F.count_if(F.col("loaded_at") > F.col("first_loaded")).alias("repeat_rows"),
        F.count_distinct("match_id").alias("matches")))
