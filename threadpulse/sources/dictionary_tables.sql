-- Both code dictionaries in one table, tagged with their table name.
SELECT 'action_type' AS dictionary, CAST(id AS INTEGER) AS id, name FROM action_type
UNION ALL
SELECT 'target_types', CAST(id AS INTEGER), name FROM target_types
