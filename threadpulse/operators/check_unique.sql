-- Key values held by two or more rows.
SELECT 'users' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS key_value, COUNT(*) AS n_rows
FROM users WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'users' AS table_name, 'username' AS column_name, CAST(username AS VARCHAR) AS key_value, COUNT(*) AS n_rows
FROM users WHERE username IS NOT NULL GROUP BY username HAVING COUNT(*) > 1
UNION ALL
SELECT 'topics' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS key_value, COUNT(*) AS n_rows
FROM topics WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'messages' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS key_value, COUNT(*) AS n_rows
FROM messages WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
