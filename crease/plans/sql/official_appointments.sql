-- Matches officiated per official and role.
SELECT official_id, official_role, min(official_name) AS official_name, count(DISTINCT match_id) AS matches FROM (
  SELECT match_id, match_referees_id AS official_id, match_referees AS official_name, 'Referee' AS official_role FROM ball_by_ball
  UNION ALL SELECT match_id, reserve_umpires_id, reserve_umpires, 'Reserve Umpire' FROM ball_by_ball
  UNION ALL SELECT match_id, tv_umpires_id, tv_umpires, 'TV Umpire' FROM ball_by_ball
  UNION ALL SELECT match_id, umpire_1_id, umpire_1, 'Umpire' FROM ball_by_ball
  UNION ALL SELECT match_id, umpire_2_id, umpire_2, 'Umpire' FROM ball_by_ball
) WHERE official_id IS NOT NULL GROUP BY official_id, official_role
