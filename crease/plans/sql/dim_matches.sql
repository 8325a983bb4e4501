-- One row per distinct set of match attributes; keys are MD5 hashes of '-'-joined text.
WITH m AS (
  SELECT DISTINCT match_id,
    CASE WHEN regexp_full_match(dates_1, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(dates_1, '%Y-%m-%d') AS DATE) END AS match_date,
    match_number, event_stage, match_type_number, venue, city, team_1, team_2, toss_winner,
    toss_decision, match_result, winner, by_runs, by_wickets, method, player_of_match_id,
    match_referees_id, reserve_umpires_id, tv_umpires_id, umpire_1_id, umpire_2_id,
    event_name, season, match_type, gender, overs, team_type, balls_per_over
  FROM ball_by_ball
)
SELECT match_id,
  md5(concat_ws('-', coalesce(event_name, '<null>'), coalesce(season, '<null>'),
      coalesce(match_type, '<null>'), coalesce(gender, '<null>'),
      coalesce(CAST(overs AS VARCHAR), '<null>'), coalesce(team_type, '<null>'),
      coalesce(CAST(balls_per_over AS VARCHAR), '<null>'))) AS event_id,
  CAST(strftime(match_date, '%Y%m%d') AS INTEGER) AS match_date_key,
  CASE WHEN venue IS NOT NULL AND city IS NOT NULL THEN md5(venue || '-' || city) END AS venue_id,
  CASE WHEN team_1 IS NOT NULL THEN md5(team_1 || '-' || coalesce(team_type, '<null>')) END AS team1_id,
  CASE WHEN team_2 IS NOT NULL THEN md5(team_2 || '-' || coalesce(team_type, '<null>')) END AS team2_id,
  CASE WHEN toss_winner IS NOT NULL THEN md5(toss_winner || '-' || coalesce(team_type, '<null>')) END AS toss_winner_team_id,
  CASE WHEN winner IS NOT NULL THEN md5(winner || '-' || coalesce(team_type, '<null>')) END AS winner_team_id,
  player_of_match_id, umpire_1_id, umpire_2_id, tv_umpires_id AS tv_umpire_id,
  match_referees_id AS match_referee_id, reserve_umpires_id AS reserve_umpire_id,
  match_number, event_stage, match_type_number, toss_decision, match_result,
  by_runs AS won_by_runs, by_wickets AS won_by_wickets, method AS result_method
FROM m
