"""Loads into the table store: the first full build, insert-only incremental loads of
the kept tables, and a full refresh.

Kept tables (the delivery fact and the events dimension) only ever gain rows whose key
is not stored yet; replaced tables are rewritten on every run. See
``crease.sources.store`` for how a load becomes visible whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.versions import one_version_per_key
from crease.plans.aggregates import TOTALS_COLUMNS
from crease.plans.facts import FACT_INPUTS, STAGED_KEY, fct_deliveries
from crease.plans.model import StarSchema, regular_innings
from crease.sources.feed import stage_deliveries
from crease.sources.keyed import KeyedTable
from crease.sources.scratch import Scratch
from crease.sources.store import TableStore

# Tables a build writes, in build order, with their key for kept tables.
KEPT = {"dim_events": "event_id", "fct_deliveries": "delivery_key"}
REPLACED = ["dim_venues", "dim_teams", "dim_players", "dim_officials", "dim_matches",
            "player_match_performance"]
BUILD_ORDER = ["dim_events", "dim_venues", "dim_teams", "dim_players", "dim_officials",
               "dim_matches", "fct_deliveries", "player_match_performance"]

# The IDs of so many matches take some tens of MB in an executor.
MOST_COPIED_MATCHES = 500_000

# Star-schema attribute holding each replaced table.
_ATTRIBUTE = {"dim_venues": "venues", "dim_teams": "teams", "dim_players": "players",
              "dim_officials": "officials", "dim_matches": "matches"}


def build_all(store: TableStore, raw: DataFrame) -> DataFrame:
    """Build every stored table from the raw feed: kept tables gain their unseen keys
    (everything on a first run), replaced tables are overwritten. The dimensions are
    written once, straight into the store; the performance table is then built from
    the stored fact, so the fact is computed once.

    Returns (table_name, row_count) as stored after the run."""
    schema = StarSchema(raw, store=store)
    store.append_new("dim_events", schema.events, KEPT["dim_events"])
    for name, attribute in _ATTRIBUTE.items():
        getattr(schema, attribute)
    store.append("fct_deliveries", unseen_deliveries(store, schema).fact)
    schema.__dict__["fact"] = store.read("fct_deliveries")
    store.replace("player_match_performance", schema.performance)
    return row_counts(store)


def read_stored(store: TableStore, name: str) -> DataFrame:
    if name in KEPT:
        return store.read(name)
    return store.spark.read.parquet(store.path(name))


def row_counts(store: TableStore) -> DataFrame:
    """Rows held by each stored table (counts come from Parquet footers)."""
    rows = [(name, read_stored(store, name).count()) for name in BUILD_ORDER]
    return store.spark.createDataFrame(rows, "table_name string, row_count bigint")


def unseen_deliveries(store: TableStore, schema: StarSchema) -> StarSchema:
    """Restrict the schema's fact to staged rows whose delivery key is not stored, before
    any name is resolved for them. Dimensions still come from every row.

    The unseen keys are found among the keys alone, an over at a time: each delivery is a bit
    of its over. Whole rows are shuffled only for matches that have unseen deliveries, as long
    as there are at most ``MOST_COPIED_MATCHES`` of these."""
    if store.exists("fct_deliveries"):
        scratch = Scratch(store.spark)
        over = [*STAGED_KEY[:-1], F.shiftright("delivery_in_over", 6).alias("balls")]
        ball, none = F.expr("coalesce(shiftleft(1L, delivery_in_over & 63), 1L)"), F.lit(0).cast("long")
        stored = store.read("fct_deliveries").select(*over, ball.alias("stored"), none.alias("given"))
        given = schema.stg.select(*over, none.alias("stored"), ball.alias("given"))
        names = [*STAGED_KEY[:-1], "balls"]
        unseen = scratch.store(
            stored.unionByName(given).groupBy(*names)
            .agg(F.bit_or("given").bitwiseAND(F.bitwise_not(F.bit_or("stored"))).alias("unseen")).where("unseen != 0")
            .select("unseen", *[F.col(c).alias(f"unseen_{c}") for c in names]))
        matches = scratch.store(unseen.select(F.col("unseen_match_id").alias("touched_match")).distinct())
        rows = schema.stg
        if matches.count() <= MOST_COPIED_MATCHES:
            rows = rows.join(F.broadcast(matches), F.col("match_id").eqNullSafe(F.col("touched_match")), "left_semi")
        same = [F.col(c).eqNullSafe(F.col(f"unseen_{c}")) for c in STAGED_KEY[:-1]]
        same += [F.shiftright("delivery_in_over", 6).eqNullSafe(F.col("unseen_balls")), F.col("unseen").bitwiseAND(ball) != 0]
        schema.__dict__["fact_source"] = rows.join(unseen, same, "left_semi")
    return schema


def build_twice(store: TableStore, first: DataFrame, second: DataFrame) -> DataFrame:
    """Build every table from ``first``, then bring the same store up to date from
    ``second``. Returns (table_name, first_rows, second_rows)."""
    before = build_all(store, first).withColumnRenamed("row_count", "first_rows")
    after = build_all(TableStore(store.spark, store.root), second).withColumnRenamed("row_count", "second_rows")
    return before.join(after, "table_name")


def load_fact(store: TableStore, raw: DataFrame) -> DataFrame:
    """Insert-only load of the delivery fact: dimensions and player IDs come from the
    whole source given, and only rows whose delivery key is not stored are appended."""
    return store.append("fct_deliveries", unseen_deliveries(store, StarSchema(raw)).fact)


def load_events(store: TableStore, raw: DataFrame) -> DataFrame:
    """Insert-only load of the events dimension."""
    return store.append_new("dim_events", StarSchema(raw).events, "event_id")


def refresh_fact(store: TableStore, raw: DataFrame) -> DataFrame:
    """Rebuild the delivery fact from scratch over the source given, replacing any
    stored copy: every source row gives a row."""
    return store.refresh("fct_deliveries", StarSchema(raw).fact)


def stage_fact_load(store: TableStore, raw: DataFrame) -> str:
    """The first half of ``load_fact``: write the new rows to a pending folder without
    publishing them. Used to show that a stopped load leaves no visible trace."""
    return store.stage("fct_deliveries", unseen_deliveries(store, StarSchema(raw)).fact)


def correct_fact(table: KeyedTable, batch: DataFrame, known: DataFrame) -> DataFrame:
    """Bring a stored delivery fact up to date: new deliveries of ``batch`` are inserted, and
    stored ones replaced where the batch holds a version loaded later. Player IDs come from
    all rows of ``known``. Each delivery has one row, with the time it was loaded; running
    the same batch again changes nothing. ``table`` is grouped by match_id, which a
    delivery's versions share."""
    staged = stage_deliveries(batch, keep=("loaded_at",)).select(*FACT_INPUTS, "loaded_at")
    current = one_version_per_key(staged, STAGED_KEY, "loaded_at")
    return table.upsert(fct_deliveries(current, StarSchema(known).players, keep=("loaded_at",)), "delivery_key", "loaded_at")


def refresh_performance(table: KeyedTable, batch: DataFrame, known: DataFrame) -> DataFrame:
    """Bring a stored player-match performance table up to date: every match that ``batch``
    touches is worked out again from the current version of its deliveries in ``known``,
    and replaces the stored rows of that match. Other matches keep every value. Versions are
    chosen among the columns that the figures need, not among whole rows."""
    touched = batch.select("match_id").distinct()
    schema = StarSchema(known)
    rows = known.where(regular_innings()).join(touched, "match_id", "left_semi")
    staged = stage_deliveries(rows, keep=("loaded_at",)).select(*STAGED_KEY, *TOTALS_COLUMNS, "loaded_at")
    schema.__dict__["fact_source"] = one_version_per_key(staged, STAGED_KEY, "loaded_at")
    return table.replace_groups(touched, schema.performance)
