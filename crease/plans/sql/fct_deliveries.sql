-- Delivery fact with one resolved ID per role.
SELECT * EXCLUDE (loaded_at) FROM ({loaded_fact})
