"""A nine-ball match worked out by hand, as raw feed rows.

Match 1 on 2024-03-31 at Park, Town. Reds (Ana r1, Bo r2, Cy r3) bat first against
Blues (Di b1, Ed b2, Flo b3); Reds win. Names, teams and places are made up for the
test.
"""

from __future__ import annotations

import datetime as dt

from crease.sources.feed import RAW_SCHEMA

BASE = {
    "match_id": 1, "over_number": 0, "dates_1": "2024-03-31", "venue": "Park", "city": "Town",
    "event_name": "Cup", "season": "2024", "match_type": "T20", "gender": "male",
    "team_type": "club", "overs": 20, "balls_per_over": 6, "match_number": 1,
    "team_1": "Reds", "team_2": "Blues", "toss_winner": "Reds", "toss_decision": "bat",
    "winner": "Reds",
    "team_1_player_1": "Ana", "team_1_player_1_id": "r1",
    "team_1_player_2": "Bo", "team_1_player_2_id": "r2",
    "team_1_player_3": "Cy", "team_1_player_3_id": "r3",
    "team_2_player_1": "Di", "team_2_player_1_id": "b1",
    "team_2_player_2": "Ed", "team_2_player_2_id": "b2",
    "team_2_player_3": "Flo", "team_2_player_3_id": "b3",
    "loaded_at": dt.datetime(2024, 4, 1, 6, 0, 0),
}

# (innings, delivery, batter, non_striker, bowler, runs_batter, extras, runs_total,
#  wicket_kind, player_out, fielder_1, fielder_2)
BALLS = [
    (1, 1, "Ana", "Bo", "Di", 4, {}, 4, None, None, None, None),
    (1, 2, "Ana", "Bo", "Di", 0, {"extras_wides": 1}, 1, None, None, None, None),
    (1, 3, "Ana", "Bo", "Di", 6, {}, 6, None, None, None, None),
    (1, 4, "Ana", "Bo", "Di", 0, {"extras_byes": 4}, 4, None, None, None, None),
    (1, 5, "Ana", "Bo", "Di", 0, {}, 0, None, None, None, None),
    (1, 6, "Ana", "Bo", "Di", 0, {}, 0, "run out", "Bo", "Ed", "Flo"),
    (1, 7, "Ana", "Cy", "Di", 0, {}, 0, "caught", "Ana", "Ed", None),
    (2, 1, "Di", "Ed", "Cy", 1, {"extras_noballs": 1}, 2, None, None, None, None),
    (2, 2, "Ed", "Di", "Cy", 0, {}, 0, "retired hurt", "Ed", None, None),
]


def worked_rows(**changes) -> list[dict]:
    rows = []
    for inn, ball, bat, ns, bowl, rb, extras, rt, kind, out, f1, f2 in BALLS:
        row = dict(BASE, innings=inn, delivery_number=ball, batter=bat, non_striker=ns,
                   bowler=bowl, runs_batter=rb, runs_extras=rt - rb, runs_total=rt,
                   wicket_kind=kind, wicket_player_out=out, wicket_fielder_1=f1,
                   wicket_fielder_2=f2, **extras)
        row.update(changes)
        rows.append(row)
    return rows


def feed(spark, rows):
    tuples = [tuple(r.get(f.name) for f in RAW_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(tuples, RAW_SCHEMA)
