"""Live views kept current from the delivery stream, and routing of late rows.

The feed re-sends deliveries and corrects them; a live figure must count each delivery
key once, using the version loaded first, whatever order the rows arrive in and however
often the stream restarts. The live views keep, per (match, innings), the first-loaded
version of each delivery key in streaming state and emit a fresh snapshot of that
innings whenever one of its rows arrives. State per group is bounded by the deliveries
of one innings. Snapshots are appended per micro-batch with the batch id; the current
view takes, for each innings, the snapshot of its latest batch. A replayed batch
rewrites its own folder, so restarts never double-count.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from crease.functions.dates import iso_date
from crease.sources.feed import RAW_SCHEMA, conform
from crease.sources.store import FileSystem

# The per-group functions below run in Python workers; shipping them by value means the
# workers need only pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INNINGS = ["match_id", "innings"]
BALL = ["over_number", "delivery_number"]
STATE_SCHEMA = "versions string"


def feed_stream(spark: SparkSession, source_dir: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """A feed table read as a stream of files, conformed to the raw schema. The table is
    one Parquet file or a folder of part files."""
    path = f"{source_dir}/{name}.parquet"
    stream = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    if FileSystem(spark).is_dir(path):
        return conform(stream.parquet(path))
    return conform(stream.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir))


# Late rows -----------------------------------------------------------------------------

def with_lateness(stream: DataFrame) -> DataFrame:
    """Key, load time, match date and whole days between the match and the load."""
    d = stream.select("match_id", "innings", "over_number", "delivery_number", "loaded_at",
                      iso_date("dates_1").alias("match_date"))
    return d.withColumn("days_late", F.datediff(F.to_date("loaded_at"), F.col("match_date")))


def route_late_rows(stream: DataFrame, late_path: str, on_time_path: str, checkpoint: str,
                    allowed_days: int = 2) -> list:
    """Start two file-sink queries: rows more than ``allowed_days`` late go to the late
    table, all others (undated rows included) stay in the main flow. File sinks commit
    through their own log, so each row lands exactly once across restarts."""
    d = with_lateness(stream)
    late = F.col("days_late") > allowed_days
    queries = []
    for path, cond, tag in [(late_path, late, "late"),
                            (on_time_path, ~F.coalesce(late, F.lit(False)), "on_time")]:
        q = (d.filter(cond).writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", f"{checkpoint}/{tag}")
             .trigger(availableNow=True).start())
        queries.append(q)
    return queries


# Live views ----------------------------------------------------------------------------

def _order(version: list) -> list:
    """Sorts versions of a ball by load time, then by content; missing values come last."""
    return [(v is None, 0 if v is None else v) for v in version]


def first_versions(stored: list[list], new: list[pd.DataFrame], value_cols: list[str]) -> list[list]:
    """Merge stored first versions with newly arrived rows: per ball, the row with the
    smallest load time (ties broken by content, so any arrival order gives the same
    answer). Load times are whole microseconds since 1970, whatever the session's zone.
    An innings has few rows, for which plain lists are much faster than data frames."""
    first = {tuple(version[:len(BALL)]): version for version in stored}
    for rows in new:
        columns = [[None if v != v else v for v in rows[c].tolist()] for c in BALL + ["loaded_at"] + value_cols]
        for version in map(list, zip(*columns)):
            known = first.setdefault(tuple(version[:len(BALL)]), version)
            if known is not version and _order(version) < _order(known):
                first[tuple(version[:len(BALL)])] = version
    return list(first.values())


def _live(value_cols: list[str], summarise):
    def fn(key, batches, state):
        stored = json.loads(state.get[0]) if state.exists else []
        versions = first_versions(stored, list(batches), value_cols)
        state.update((json.dumps(versions),))
        yield summarise(key, versions)
    return fn


def _batting_snapshot(key, versions: list[list]) -> pd.DataFrame:
    runs_of: dict[str | None, list] = {}
    for *_, batter, runs in versions:
        runs_of.setdefault(batter, []).append(runs)
    rows = []
    for batter, runs in runs_of.items():
        known = [int(r) for r in runs if r is not None]
        rows.append((key[0], key[1], batter, sum(known) if known else None, len(runs), known.count(4), known.count(6)))
    return pd.DataFrame(rows, columns=["match_id", "innings", "batter", "runs", "balls", "fours", "sixes"])


def _scoreboard_snapshot(key, versions: list[list]) -> pd.DataFrame:
    _, _, loaded, runs, wickets, wides, noballs = zip(*versions)
    return pd.DataFrame([{
        "match_id": key[0], "innings": key[1],
        "runs": int(sum(r or 0 for r in runs)),
        "wickets": sum(w is not None for w in wickets),
        "legal_balls": sum(not w and not n for w, n in zip(wides, noballs)),
        "last_loaded_at": max((int(t) for t in loaded if t is not None), default=None),
    }])


BATTING_VIEW = "match_id long, innings int, batter string, runs long, balls long, fours long, sixes long"
SCOREBOARD_VIEW = "match_id long, innings int, runs long, wickets long, legal_balls long, last_loaded_at long"

LIVE_VIEWS = {
    "batting": (["batter", "runs_batter"], _batting_snapshot, BATTING_VIEW),
    "scoreboard": (["runs_total", "wicket_kind", "extras_wides", "extras_noballs"],
                   _scoreboard_snapshot, SCOREBOARD_VIEW),
}


def live_snapshots(stream: DataFrame, view: str) -> DataFrame:
    """Snapshots of each innings' current figures, emitted as its rows arrive."""
    value_cols, summarise, schema = LIVE_VIEWS[view]
    rows = stream.select(*INNINGS, *BALL, F.unix_micros("loaded_at").alias("loaded_at"), *value_cols)
    live = rows.groupBy(*INNINGS).applyInPandasWithState(
        _live(value_cols, summarise), schema, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    if view == "scoreboard":
        live = live.withColumn("last_loaded_at", F.timestamp_micros("last_loaded_at"))
    return live


def start_live_view(stream: DataFrame, view: str, path: str, checkpoint: str):
    """Run a live view into ``path``: each micro-batch's snapshots are written to their
    own ``batch=<id>`` folder (a replayed batch overwrites its folder)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id:012d}")

    return (live_snapshots(stream, view).writeStream.outputMode("update")
            .foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def current_view(spark: SparkSession, path: str, view: str) -> DataFrame:
    """The current figures: for each innings, its rows from the latest batch that
    emitted it."""
    snaps = spark.read.parquet(path)
    latest = snaps.groupBy(*INNINGS).agg(F.max("batch").alias("batch"))
    cols = [c.split()[0] for c in LIVE_VIEWS[view][2].split(", ")]
    return snaps.join(latest, INNINGS + ["batch"], "left_semi").select(*cols)


# Chances of winning --------------------------------------------------------------------

def start_win_chances(stream: DataFrame, score, path: str, checkpoint: str):
    """Score the deliveries of chases as they arrive. ``score`` adds ``win_probability`` to a
    batch of rows. Each micro-batch goes to its own folder, as for live views."""
    rows = stream.filter(F.col("innings") == 2).select(
        "match_id", *BALL, "loaded_at", "target_remaining", "balls_remaining")

    def write(batch: DataFrame, batch_id: int) -> None:
        score(batch).write.mode("overwrite").parquet(f"{path}/batch={batch_id:012d}")

    return (rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def current_win_chances(spark: SparkSession, path: str) -> DataFrame:
    """The chance before every delivery, from the version of it that was loaded first."""
    chance = F.min(F.struct("loaded_at", "win_probability"))["win_probability"]
    return spark.read.parquet(path).groupBy("match_id", *BALL).agg(chance.alias("win_probability"))
