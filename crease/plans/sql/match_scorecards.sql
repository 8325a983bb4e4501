-- Scorecards per innings, with batters and bowlers listed in order of appearance.
WITH d AS (
  SELECT match_id, innings, over_number * 1000 + delivery_number AS n, trim(batter) AS batter, trim(non_striker) AS partner,
    trim(bowler) AS bowler, trim(wicket_player_out) AS gone, trim(wicket_fielder_1) AS f1, trim(wicket_fielder_2) AS f2,
    wicket_kind AS kind, runs_batter, runs_extras, runs_total, team_1, team_2,
    trim(batter) IN (SELECT trim(x) FROM unnest([{roster_1}]) AS u(x)) AS s1,
    trim(batter) IN (SELECT trim(x) FROM unnest([{roster_2}]) AS u(x)) AS s2
  FROM ({latest_rows})
), votes AS (
  SELECT match_id, innings, CASE WHEN s1 THEN team_1 ELSE team_2 END AS team, count(*) AS v
  FROM d WHERE coalesce(s1, false) <> coalesce(s2, false) GROUP BY ALL
), side AS (
  SELECT match_id, innings, CASE WHEN count(*) = 1 THEN min(team) END AS batting_team
  FROM (SELECT *, max(v) OVER (PARTITION BY match_id, innings) AS top FROM votes WHERE team IS NOT NULL) WHERE v = top GROUP BY ALL
), seen AS (
  SELECT match_id, innings, name, min(p) AS p FROM (
    SELECT match_id, innings, batter AS name, n * 3 AS p FROM d UNION ALL SELECT match_id, innings, partner, n * 3 + 1 FROM d
    UNION ALL SELECT match_id, innings, gone, n * 3 + 2 FROM d) WHERE name IS NOT NULL GROUP BY ALL
), faced AS (
  SELECT match_id, innings, batter AS name, sum(runs_batter) AS runs, count(*) AS balls,
    count(*) FILTER (WHERE runs_batter = 4) AS fours, count(*) FILTER (WHERE runs_batter = 6) AS sixes FROM d GROUP BY ALL
), outs AS (
  SELECT match_id, innings, gone AS name, kind, bowler, f1, f2 FROM d WHERE gone IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id, innings, gone ORDER BY n DESC) = 1
), batting AS (
  SELECT match_id, innings, list({'name': name, 'runs': coalesce(runs, 0), 'balls': coalesce(balls, 0), 'fours': coalesce(fours, 0),
    'sixes': coalesce(sixes, 0), 'how_out': kind, 'bowler': bowler, 'fielder_1': f1, 'fielder_2': f2} ORDER BY p) AS batting
  FROM seen LEFT JOIN faced USING (match_id, innings, name) LEFT JOIN outs USING (match_id, innings, name) GROUP BY ALL
), bowled AS (
  SELECT match_id, innings, bowler AS name, min(n) AS p, count(*) AS balls, sum(runs_total) AS runs,
    count(*) FILTER (WHERE kind NOT IN ('run out', 'retired hurt', 'obstructing the field', 'retired out')) AS wickets FROM d GROUP BY ALL
), bowling AS (
  SELECT match_id, innings, list({'name': name, 'balls': balls, 'runs': runs, 'wickets': wickets} ORDER BY p) AS bowling
  FROM bowled GROUP BY ALL
), totals AS (
  SELECT match_id, innings, sum(runs_total) AS runs, count(kind) AS wickets, sum(runs_extras) AS extras FROM d GROUP BY ALL
)
SELECT match_id, innings, batting_team, runs, wickets, extras, batting, bowling
FROM totals JOIN batting USING (match_id, innings) JOIN bowling USING (match_id, innings) LEFT JOIN side USING (match_id, innings)
