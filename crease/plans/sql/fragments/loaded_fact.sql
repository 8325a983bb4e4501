-- Delivery fact with one resolved ID per role. A printed name resolves to its smallest
-- player ID differing from the name, else to itself when (name, name) is listed.
WITH players AS (
  {dim_players}
), ids AS (
  SELECT player_name,
    coalesce(min(CASE WHEN player_id <> player_name THEN player_id END),
             max(CASE WHEN player_id = player_name THEN player_name END)) AS player_id
  FROM players WHERE player_name IS NOT NULL GROUP BY player_name
)
SELECT
  md5(concat_ws('-', CAST(b.match_id AS VARCHAR), coalesce(CAST(b.innings AS VARCHAR), '<null>'),
      coalesce(CAST(b.over_number AS VARCHAR), '<null>'), coalesce(CAST(b.delivery_number AS VARCHAR), '<null>'))) AS delivery_key,
  b.match_id,
  md5(concat_ws('-', coalesce(event_name, '<null>'), coalesce(season, '<null>'),
      coalesce(match_type, '<null>'), coalesce(gender, '<null>'),
      coalesce(CAST(overs AS VARCHAR), '<null>'), coalesce(team_type, '<null>'),
      coalesce(CAST(balls_per_over AS VARCHAR), '<null>'))) AS event_id,
  CAST(strftime(CASE WHEN regexp_full_match(dates_1, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(dates_1, '%Y-%m-%d') AS DATE) END, '%Y%m%d') AS INTEGER) AS match_date_key,
  CASE WHEN venue IS NOT NULL AND city IS NOT NULL THEN md5(venue || '-' || city) END AS venue_id,
  CASE WHEN innings = 1 AND team_1 IS NOT NULL THEN md5(team_1 || '-' || coalesce(team_type, '<null>'))
       WHEN innings = 2 AND team_2 IS NOT NULL THEN md5(team_2 || '-' || coalesce(team_type, '<null>')) END AS batting_team_id,
  CASE WHEN innings = 1 AND team_2 IS NOT NULL THEN md5(team_2 || '-' || coalesce(team_type, '<null>'))
       WHEN innings = 2 AND team_1 IS NOT NULL THEN md5(team_1 || '-' || coalesce(team_type, '<null>')) END AS bowling_team_id,
  i1.player_id AS batter_id, i2.player_id AS bowler_id, i3.player_id AS non_striker_id,
  i4.player_id AS wicket_player_out_id, i5.player_id AS wicket_fielder1_id, i6.player_id AS wicket_fielder2_id,
  innings, over_number AS over_in_innings, delivery_number AS delivery_in_over,
  runs_batter, runs_extras, runs_total, extras_wides, extras_noballs, extras_byes,
  extras_legbyes, extras_penalty, target_remaining, balls_remaining,
  coalesce(powerplay, false) AS is_powerplay, wicket_kind IS NOT NULL AS is_wicket,
  super_over AS is_super_over, coalesce(review_umpires_call, false) AS is_review_umpires_call,
  wicket_kind, review_by, review_umpire, review_batter, review_decision, review_type, loaded_at
FROM ball_by_ball b
LEFT JOIN ids i1 ON i1.player_name = b.batter
LEFT JOIN ids i2 ON i2.player_name = b.bowler
LEFT JOIN ids i3 ON i3.player_name = b.non_striker
LEFT JOIN ids i4 ON i4.player_name = b.wicket_player_out
LEFT JOIN ids i5 ON i5.player_name = b.wicket_fielder_1
LEFT JOIN ids i6 ON i6.player_name = b.wicket_fielder_2
