-- Distinct grounds with both venue and city present.
SELECT md5(venue || '-' || city) AS venue_id, venue AS venue_name, city
FROM (SELECT DISTINCT venue, city FROM ball_by_ball WHERE venue IS NOT NULL AND city IS NOT NULL)
