-- The starter models over the id table.
SELECT 'first' AS model, id FROM example_ids
UNION ALL SELECT 'second', id FROM example_ids WHERE id = 1
