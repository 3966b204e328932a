-- Row count of each forum table, repeats and NULL rows included.
SELECT 'users' AS table_name, COUNT(*) AS n_rows FROM users
UNION ALL SELECT 'topics', COUNT(*) FROM topics
UNION ALL SELECT 'messages', COUNT(*) FROM messages
UNION ALL SELECT 'logs', COUNT(*) FROM logs
