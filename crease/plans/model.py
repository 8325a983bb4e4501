"""The star schema as one object: staging, dimensions, fact and aggregates of a feed.

Tables are built on first use and shared between the plans that need them. The
dimensions are small (distinct tuples) but each costs a scan of the feed, and the
player dimension a 29-slot unpivot of the 48 roster columns; several plans read them
(name resolution, name lookups, match joins). So each dimension is computed once and
written as a Parquet table into a table store under the session's shared checkpoint
folder: later plans read the small stored table instead of rescanning the feed, a lost
executor recomputes nothing upstream of it, and Catalyst plans joins against it with
its real file size (a dimension is broadcast only when that size is under the
threshold). The fact and the aggregates stay lazy; they are as large as the feed and
are streamed through by their consumers.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.plans import aggregates, dimensions, facts, marts
from crease.sources.feed import stage_deliveries
from crease.sources.store import TableStore


class StarSchema:
    """All models of one raw feed.

    ``fact_filter`` restricts the fact (and so the aggregates and the mart) to some
    rows while the dimensions still come from every row."""

    def __init__(self, raw: DataFrame, fact_filter=None, store: TableStore | None = None):
        self.raw = raw
        self.fact_filter = fact_filter
        self._store = store

    @property
    def store(self) -> TableStore:
        if self._store is None:
            self._store = TableStore.fresh(self.raw.sparkSession, label="model")
        return self._store

    def materialize(self, name: str, df: DataFrame) -> DataFrame:
        """Write a dimension once into the store and read it back."""
        return self.store.replace(name, df)

    @cached_property
    def stg(self) -> DataFrame:
        return stage_deliveries(self.raw)

    @cached_property
    def dates(self) -> DataFrame:
        return self.materialize("dim_dates", dimensions.dim_dates(self.stg))

    @cached_property
    def events(self) -> DataFrame:
        # Not "dim_events": that name is the insert-only table the loads keep.
        return self.materialize("dim_events_all", dimensions.dim_events(self.stg))

    @cached_property
    def venues(self) -> DataFrame:
        return self.materialize("dim_venues", dimensions.dim_venues(self.stg))

    @cached_property
    def teams(self) -> DataFrame:
        return self.materialize("dim_teams", dimensions.dim_teams(self.stg))

    @cached_property
    def players(self) -> DataFrame:
        return self.materialize("dim_players", dimensions.dim_players(self.stg))

    @cached_property
    def officials(self) -> DataFrame:
        return self.materialize("dim_officials", dimensions.dim_officials(self.stg))

    @cached_property
    def matches(self) -> DataFrame:
        return self.materialize("dim_matches", dimensions.dim_matches(self.stg))

    @cached_property
    def fact_source(self) -> DataFrame:
        return self.stg if self.fact_filter is None else self.stg.filter(self.fact_filter)

    @cached_property
    def fact(self) -> DataFrame:
        return facts.fct_deliveries(self.fact_source, self.players)

    @cached_property
    def fact_literal(self) -> DataFrame:
        return facts.fct_deliveries_literal(self.fact_source, self.players)

    @cached_property
    def totals(self) -> DataFrame:
        """Stored once, as batting and bowling both read it. A fact that is already there is
        added up; otherwise staged rows are, which takes no fact."""
        built = self.__dict__.get("fact")
        return self.materialize("player_match_totals", aggregates.player_match_totals_by_name(
            self.fact_source, self.players) if built is None else aggregates.player_match_totals(built))

    @cached_property
    def batting(self) -> DataFrame:
        return aggregates.batting_by_match(self.totals, self.matches, self.players)

    @cached_property
    def bowling(self) -> DataFrame:
        return aggregates.bowling_by_match(self.totals, self.matches, self.players)

    @cached_property
    def performance(self) -> DataFrame:
        return marts.player_match_performance(
            self.batting, self.bowling, self.matches, self.teams, self.players,
            self.events, self.venues, self.dates)


def regular_innings() -> F.Column:
    """The two regular innings; super overs are innings 3 and later."""
    return F.col("innings").isin(1, 2)
