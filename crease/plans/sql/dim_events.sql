-- Distinct competition editions over seven attributes, NULLs kept.
SELECT md5(concat_ws('-', coalesce(event_name, '<null>'), coalesce(season, '<null>'),
      coalesce(match_type, '<null>'), coalesce(gender, '<null>'),
      coalesce(CAST(overs AS VARCHAR), '<null>'), coalesce(team_type, '<null>'),
      coalesce(CAST(balls_per_over AS VARCHAR), '<null>'))) AS event_id,
  event_name, season, match_type, gender, overs AS overs_limit, team_type, balls_per_over
FROM (SELECT DISTINCT event_name, season, match_type, gender, overs, team_type, balls_per_over FROM ball_by_ball)
