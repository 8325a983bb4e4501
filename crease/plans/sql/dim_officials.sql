-- Distinct officials with their role, from the five slots.
SELECT DISTINCT official_id, official_name, official_role FROM (
  SELECT match_referees_id AS official_id, match_referees AS official_name, 'Referee' AS official_role FROM ball_by_ball
  UNION ALL SELECT reserve_umpires_id, reserve_umpires, 'Reserve Umpire' FROM ball_by_ball
  UNION ALL SELECT tv_umpires_id, tv_umpires, 'TV Umpire' FROM ball_by_ball
  UNION ALL SELECT umpire_1_id, umpire_1, 'Umpire' FROM ball_by_ball
  UNION ALL SELECT umpire_2_id, umpire_2, 'Umpire' FROM ball_by_ball
) WHERE official_id IS NOT NULL
