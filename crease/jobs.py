"""Entry points: one function per named job, each taking a Spark session and the folder
holding the source tables, and returning the job's result as a DataFrame.

The folder holds ``ball_by_ball.parquet`` (the raw feed's first load),
``ball_by_ball_update.parquet`` (its next batch) and ``example_ids.parquet`` (the id
table of the starter models). Jobs that store tables write them into a fresh table
store under the session's checkpoint folder and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.profile import profile_columns
from crease.plans import form, loads, quality, scorecards, seasons
from crease.plans.model import StarSchema, regular_innings
from crease.plans.team_sheets import resolve_match_names
from crease.sources.feed import MATCH_COLUMNS, read_feed, read_table
from crease.sources.keyed import KeyedTable
from crease.sources.store import TableStore

FEED = "ball_by_ball"
UPDATE = "ball_by_ball_update"
IDS = "example_ids"


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, FEED)


def _both(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, FEED).unionByName(read_feed(spark, source_dir, UPDATE))


def _schema(spark: SparkSession, source_dir: str) -> StarSchema:
    return StarSchema(_raw(spark, source_dir))


# Star schema ---------------------------------------------------------------------------

def stg_deliveries(spark, source_dir):
    return _schema(spark, source_dir).stg


def dim_dates(spark, source_dir):
    return _schema(spark, source_dir).dates


def dim_events(spark, source_dir, store=None):
    """``store`` is the lasting table store to add to; a new one by default."""
    return loads.load_events(store or TableStore.fresh(spark), _raw(spark, source_dir))


def dim_venues(spark, source_dir):
    return _schema(spark, source_dir).venues


def dim_teams(spark, source_dir):
    return _schema(spark, source_dir).teams


def dim_players(spark, source_dir):
    return _schema(spark, source_dir).players


def dim_officials(spark, source_dir):
    return _schema(spark, source_dir).officials


def dim_matches(spark, source_dir):
    return _schema(spark, source_dir).matches


def fct_deliveries(spark, source_dir, store=None):
    """``store`` is the lasting table store to add to; a new one by default."""
    return loads.load_fact(store or TableStore.fresh(spark), _raw(spark, source_dir))


def fct_deliveries_literal(spark, source_dir):
    return _schema(spark, source_dir).fact_literal


def batting_by_match(spark, source_dir):
    return _schema(spark, source_dir).batting


def bowling_by_match(spark, source_dir):
    return _schema(spark, source_dir).bowling


def player_match_performance(spark, source_dir):
    s = _schema(spark, source_dir)
    return TableStore.fresh(spark).replace("player_match_performance", s.performance)


def player_match_performance_regular(spark, source_dir):
    s = StarSchema(_raw(spark, source_dir), fact_filter=regular_innings())
    return TableStore.fresh(spark).replace("player_match_performance_regular", s.performance)


# Loads ---------------------------------------------------------------------------------

def full_build(spark, source_dir, store=None):
    """Build all tables into ``store``, a lasting table store; a new one by default."""
    return loads.build_all(store or TableStore.fresh(spark), _raw(spark, source_dir))


def repeat_build(spark, source_dir, store=None):
    """Build all tables, then again on the same store with the next batch added."""
    return loads.build_twice(store or TableStore.fresh(spark), _raw(spark, source_dir), _both(spark, source_dir))


def incremental_fact_load(spark, source_dir):
    store = TableStore.fresh(spark)
    loads.load_fact(store, _raw(spark, source_dir))
    return loads.load_fact(store, _both(spark, source_dir))


def incremental_events_load(spark, source_dir):
    store = TableStore.fresh(spark)
    loads.load_events(store, _raw(spark, source_dir))
    return loads.load_events(store, _both(spark, source_dir))


def restart_incremental_load(spark, source_dir):
    """The incremental fact load, stopped after it has written its rows but before
    they were published, then started again twice: the stopped attempt stays
    invisible, the second attempt publishes, and the third finds nothing new."""
    store = TableStore.fresh(spark)
    loads.load_fact(store, _raw(spark, source_dir))
    both = _both(spark, source_dir)
    loads.stage_fact_load(store, both)
    loads.load_fact(store, both)
    return loads.load_fact(store, both)


def full_refresh_load(spark, source_dir):
    store = TableStore.fresh(spark)
    loads.load_fact(store, _raw(spark, source_dir))
    return loads.refresh_fact(store, _both(spark, source_dir))


def fact_correction_load(spark, source_dir):
    """The delivery fact after its first load and the next batch, corrections included: one
    current row per delivery."""
    table = KeyedTable(spark, TableStore.fresh(spark).path("current_deliveries"), group="match_id")
    first = _raw(spark, source_dir)
    loads.correct_fact(table, first, first)
    return loads.correct_fact(table, read_feed(spark, source_dir, UPDATE), _both(spark, source_dir))


def incremental_performance_load(spark, source_dir):
    """The performance table of the regular innings after its first load and the next batch,
    which replaces the matches it touches."""
    table = KeyedTable(spark, TableStore.fresh(spark).path("current_performance"), group="match_id")
    first = _raw(spark, source_dir)
    loads.refresh_performance(table, first, first)
    return loads.refresh_performance(table, read_feed(spark, source_dir, UPDATE), _both(spark, source_dir))


# Scorecards ----------------------------------------------------------------------------

def innings_totals(spark, source_dir):
    return scorecards.innings_totals(_raw(spark, source_dir))


def match_summary(spark, source_dir):
    return scorecards.match_summary(_raw(spark, source_dir))


def match_scorecards(spark, source_dir):
    """Full scorecards of every innings."""
    return scorecards.match_scorecards(_raw(spark, source_dir))


def super_over_summary(spark, source_dir):
    return scorecards.super_over_summary(_raw(spark, source_dir))


def partnerships(spark, source_dir):
    return scorecards.partnerships(_raw(spark, source_dir))


def fall_of_wickets(spark, source_dir):
    return scorecards.fall_of_wickets(_raw(spark, source_dir))


def over_progression(spark, source_dir):
    return scorecards.over_progression(_raw(spark, source_dir))


def chase_required_rate(spark, source_dir):
    return scorecards.chase_required_rate(_raw(spark, source_dir))


# Seasons, careers, teams ---------------------------------------------------------------

def batting_career(spark, source_dir):
    s = _schema(spark, source_dir)
    return seasons.batting_career(s.batting, s.players)


def bowling_career(spark, source_dir):
    s = _schema(spark, source_dir)
    return seasons.bowling_career(s.bowling, s.players)


def season_top_run_scorers(spark, source_dir):
    s = _schema(spark, source_dir)
    return seasons.season_top_run_scorers(s.raw, s.players)


def season_top_wicket_takers(spark, source_dir):
    s = _schema(spark, source_dir)
    return seasons.season_top_wicket_takers(s.raw, s.players)


def fielding_by_match(spark, source_dir):
    return seasons.fielding_by_match(_schema(spark, source_dir).fact)


def team_season_standings(spark, source_dir):
    return seasons.team_season_standings(_raw(spark, source_dir))


def venue_summary(spark, source_dir):
    return seasons.venue_summary(_raw(spark, source_dir))


def toss_impact(spark, source_dir):
    return seasons.toss_impact(_raw(spark, source_dir))


def batter_vs_bowler(spark, source_dir):
    s = _schema(spark, source_dir)
    return seasons.batter_vs_bowler(s.raw, s.players)


def phase_scoring(spark, source_dir):
    return seasons.phase_scoring(_raw(spark, source_dir))


def venue_phase_scoring(spark, source_dir):
    """Runs, wickets and run rate per ground and innings phase."""
    return seasons.venue_phase_scoring(_raw(spark, source_dir))


def batting_partnership_records(spark, source_dir):
    """The highest partnership for each wicket in every competition season."""
    return scorecards.partnership_records(_raw(spark, source_dir))


def bowler_phase_economy(spark, source_dir):
    s = _schema(spark, source_dir)
    return seasons.bowler_phase_economy(s.raw, s.players)


def season_net_run_rate(spark, source_dir):
    """Net run rate per team and competition season."""
    return form.season_net_run_rate(_raw(spark, source_dir))


def batter_form(spark, source_dir):
    """Every batter's figures over the ten matches before each match."""
    s = _schema(spark, source_dir)
    return form.batter_form(s.raw, s.players)


def player_run_values(spark, source_dir):
    """Runs gained by batters and saved by bowlers against the average first innings."""
    s = _schema(spark, source_dir)
    return form.player_run_values(s.raw, s.players)


def opposition_adjusted_ratings(spark, source_dir):
    """Runs per ball of batters and bowlers, allowing for the strength of those they faced."""
    s = _schema(spark, source_dir)
    return form.opposition_adjusted_ratings(s.raw, s.players)


def dismissal_kinds_by_season(spark, source_dir):
    return seasons.dismissal_kinds_by_season(_raw(spark, source_dir))


def extras_by_bowling_team(spark, source_dir):
    return seasons.extras_by_bowling_team(_raw(spark, source_dir))


def event_season_summary(spark, source_dir):
    return seasons.event_season_summary(_raw(spark, source_dir))


def head_to_head_teams(spark, source_dir):
    return seasons.head_to_head_teams(_raw(spark, source_dir))


def review_outcomes(spark, source_dir):
    return seasons.review_outcomes(_raw(spark, source_dir))


def replacements_log(spark, source_dir):
    return seasons.replacements_log(_raw(spark, source_dir))


def player_of_match_counts(spark, source_dir):
    return seasons.player_of_match_counts(_raw(spark, source_dir))


def official_appointments(spark, source_dir):
    return seasons.official_appointments(_raw(spark, source_dir))


def daily_match_calendar(spark, source_dir):
    s = _schema(spark, source_dir)
    return seasons.daily_match_calendar(s.raw, s.dates)


def player_team_seasons(spark, source_dir):
    return seasons.player_team_seasons(_raw(spark, source_dir))


def player_debuts(spark, source_dir):
    return seasons.player_debuts(_raw(spark, source_dir))


def approx_distinct_batters(spark, source_dir):
    return seasons.approx_distinct_batters(_raw(spark, source_dir))


def approx_strike_rate_quantiles(spark, source_dir):
    s = _schema(spark, source_dir)
    return seasons.approx_strike_rate_quantiles(s.batting, s.matches, s.events)


# Data quality --------------------------------------------------------------------------

def starter_models(spark, source_dir):
    ids = read_table(spark, source_dir, IDS)
    store = TableStore.fresh(spark)
    models = quality.starter_models(ids)
    for model in quality.EXAMPLE_MODELS:
        store.replace(f"starter_{model}", models.filter(models.model == model))
    return spark.read.parquet(*[store.path(f"starter_{m}") for m in quality.EXAMPLE_MODELS])


def data_tests(spark, source_dir):
    return quality.data_tests(read_table(spark, source_dir, IDS))


def key_uniqueness_checks(spark, source_dir):
    s = _schema(spark, source_dir)
    return quality.key_uniqueness_checks(s.fact, s.events, s.matches, s.players)


def not_null_checks(spark, source_dir):
    s = _schema(spark, source_dir)
    return quality.not_null_checks(s.stg, s.players)


def duplicate_delivery_report(spark, source_dir):
    return quality.duplicate_delivery_report(_raw(spark, source_dir))


def match_attribute_conflicts(spark, source_dir):
    return quality.match_attribute_conflicts(_schema(spark, source_dir).matches)


def shared_player_names(spark, source_dir):
    return quality.shared_player_names(_raw(spark, source_dir))


def player_spelling_variants(spark, source_dir):
    return quality.player_spelling_variants(_raw(spark, source_dir))


def unresolved_fielders(spark, source_dir):
    s = _schema(spark, source_dir)
    return quality.unresolved_fielders(s.raw, s.players)


def unresolved_match_keys(spark, source_dir):
    return quality.unresolved_match_keys(_schema(spark, source_dir).matches)


def surrogate_key_collisions(spark, source_dir):
    s = _schema(spark, source_dir)
    return quality.surrogate_key_collisions(s.events, s.venues, s.teams)


def bad_match_dates(spark, source_dir):
    return quality.bad_match_dates(_raw(spark, source_dir))


def batting_side_check(spark, source_dir):
    return quality.batting_side_check(_raw(spark, source_dir))


def incomplete_chases(spark, source_dir):
    return quality.incomplete_chases(_raw(spark, source_dir))


def result_reconciliation(spark, source_dir):
    """Results worked out from the deliveries of both loads, compared with the stated ones."""
    return form.result_reconciliation(_both(spark, source_dir))


def load_monitoring(spark, source_dir):
    return quality.load_monitoring(_both(spark, source_dir))


def match_name_resolution(spark, source_dir):
    """Every name printed in a match, with the player ID its own team sheets give it."""
    return resolve_match_names(_raw(spark, source_dir))


def feed_column_profile(spark, source_dir):
    """Missing, blank and distinct values of every column of both feed tables, as given."""
    tables = [(name, read_table(spark, source_dir, name)) for name in (FEED, UPDATE)]
    profiles = [profile_columns(table, [c for c in table.columns if c in MATCH_COLUMNS])
                .select(F.lit(name).alias("table_name"), "*") for name, table in tables]
    return profiles[0].unionByName(profiles[1])


# Streams -------------------------------------------------------------------------------

def _stream_run(spark, source_dir, view):
    from crease.streaming import live
    store = TableStore.fresh(spark, label="stream")
    stream = live.feed_stream(spark, source_dir, UPDATE)
    q = live.start_live_view(stream, view, store.path(f"live_{view}"), store.path(f"_checkpoints/{view}"))
    q.awaitTermination()
    return live.current_view(spark, store.path(f"live_{view}"), view)


def stream_live_batting(spark, source_dir):
    return _stream_run(spark, source_dir, "batting")


def stream_live_scoreboard(spark, source_dir):
    return _stream_run(spark, source_dir, "scoreboard")


def stream_live_win_chance(spark, source_dir):
    """The chasing side's chance before every delivery of the live stream, from a model stored
    after the first load."""
    from crease.plans import forecasts
    from crease.streaming import live
    store = TableStore.fresh(spark, label="stream")
    model = forecasts.fit_stated_chances(_raw(spark, source_dir), store.path("chase_chances_model"))
    live.start_win_chances(live.feed_stream(spark, source_dir, UPDATE), lambda rows: forecasts.stated_chances(model, rows),
                           store.path("win_chances"), store.path("_checkpoints/win_chances")).awaitTermination()
    return live.current_win_chances(spark, store.path("win_chances"))


def stream_late_deliveries(spark, source_dir, allowed_days: int = 2):
    from crease.streaming import live
    store = TableStore.fresh(spark, label="stream")
    stream = live.feed_stream(spark, source_dir, UPDATE)
    for q in live.route_late_rows(stream, store.path("late_deliveries"), store.path("on_time_deliveries"),
                                  store.path("_checkpoints/late"), allowed_days):
        q.awaitTermination()
    return spark.read.parquet(store.path("late_deliveries"))


# Models and identity -------------------------------------------------------------------

def chase_win_model(spark, source_dir):
    from crease.plans import forecasts
    store = TableStore.fresh(spark, label="models")
    return forecasts.chase_win_model(_raw(spark, source_dir), store.path("chase_win_model"))


def first_innings_total_model(spark, source_dir):
    from crease.plans import forecasts
    store = TableStore.fresh(spark, label="models")
    return forecasts.first_innings_total_model(_raw(spark, source_dir), store.path("first_innings_total_model"))


def team_strength_ratings(spark, source_dir):
    from crease.plans import forecasts
    return forecasts.team_strength_ratings(_raw(spark, source_dir))


def player_identity_components(spark, source_dir):
    return quality.player_identity_components(_raw(spark, source_dir))
