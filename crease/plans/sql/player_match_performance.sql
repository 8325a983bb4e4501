-- Batting and bowling merged per match and player, with context lookups.
WITH bat AS ({batting_by_match}), bowl AS ({bowling_by_match}), m AS ({dim_matches}), d AS ({dim_dates}),
v AS ({dim_venues}), e AS ({dim_events}), t AS ({dim_teams}),
names AS (SELECT player_id, min(player_name) AS player_name FROM ({dim_players}) GROUP BY player_id),
j AS (
  SELECT coalesce(bat.match_id, bowl.match_id) AS match_id, coalesce(bat.batter_id, bowl.bowler_id) AS player_id,
    coalesce(bat.batting_team_id, bowl.bowling_team_id) AS team_id,
    coalesce(bat.match_date_key, bowl.match_date_key) AS match_date_key,
    bat.total_runs, bat.balls_faced, bat.fours AS batting_fours, bat.sixes AS batting_sixes, bat.is_out,
    bat.strike_rate AS batting_strike_rate, bat.scored_hundred, bat.scored_fifty,
    bowl.balls_bowled, bowl.overs_bowled_decimal, bowl.runs_conceded, bowl.wickets_taken, bowl.dot_balls,
    bowl.fours_conceded AS bowling_fours_conceded, bowl.sixes_conceded AS bowling_sixes_conceded,
    bowl.wides, bowl.noballs, bowl.economy_rate, bowl.bowling_average, bowl.bowling_strike_rate
  FROM bat FULL OUTER JOIN bowl ON bat.match_id = bowl.match_id AND bat.batter_id = bowl.bowler_id
), k AS (
  SELECT j.*, m.match_number, m.event_stage, m.match_result, m.winner_team_id, m.venue_id, m.event_id,
    CASE WHEN j.team_id = m.team1_id THEN m.team2_id WHEN j.team_id = m.team2_id THEN m.team1_id END AS opponent_team_id
  FROM j LEFT JOIN m ON m.match_id = j.match_id
)
SELECT k.match_id, k.match_number, k.event_stage, d.full_date AS match_date, d.year AS match_year,
  d.month_name AS match_month, d.day_name AS match_day_name, v.venue_name, v.city AS venue_city,
  e.event_name, e.season, e.match_type, k.player_id, names.player_name, k.team_id, t1.team_name,
  k.opponent_team_id, t2.team_name AS opponent_team_name, k.total_runs, k.balls_faced, k.batting_fours,
  k.batting_sixes, k.is_out, k.batting_strike_rate, k.scored_hundred, k.scored_fifty, k.balls_bowled,
  k.overs_bowled_decimal, k.runs_conceded, k.wickets_taken, k.dot_balls, k.bowling_fours_conceded,
  k.bowling_sixes_conceded, k.wides, k.noballs, k.economy_rate, k.bowling_average, k.bowling_strike_rate,
  k.match_result, k.winner_team_id, t3.team_name AS winner_team_name,
  k.team_id = k.winner_team_id AS is_winning_team_player
FROM k
LEFT JOIN d ON d.date_key = k.match_date_key
LEFT JOIN v ON v.venue_id = k.venue_id
LEFT JOIN e ON e.event_id = k.event_id
LEFT JOIN names ON names.player_id = k.player_id
LEFT JOIN t t1 ON t1.team_id = k.team_id
LEFT JOIN t t2 ON t2.team_id = k.opponent_team_id
LEFT JOIN t t3 ON t3.team_id = k.winner_team_id
