-- NULL count of every required column of the four forum tables.
SELECT 'users' AS table_name, 'id' AS column_name, COUNT(*) FILTER (WHERE id IS NULL) AS n_null FROM users
UNION ALL
SELECT 'users' AS table_name, 'username' AS column_name, COUNT(*) FILTER (WHERE username IS NULL) AS n_null FROM users
UNION ALL
SELECT 'users' AS table_name, 'created_at' AS column_name, COUNT(*) FILTER (WHERE created_at IS NULL) AS n_null FROM users
UNION ALL
SELECT 'topics' AS table_name, 'id' AS column_name, COUNT(*) FILTER (WHERE id IS NULL) AS n_null FROM topics
UNION ALL
SELECT 'topics' AS table_name, 'text' AS column_name, COUNT(*) FILTER (WHERE text IS NULL) AS n_null FROM topics
UNION ALL
SELECT 'topics' AS table_name, 'author' AS column_name, COUNT(*) FILTER (WHERE author IS NULL) AS n_null FROM topics
UNION ALL
SELECT 'topics' AS table_name, 'deleted' AS column_name, COUNT(*) FILTER (WHERE deleted IS NULL) AS n_null FROM topics
UNION ALL
SELECT 'topics' AS table_name, 'created_at' AS column_name, COUNT(*) FILTER (WHERE created_at IS NULL) AS n_null FROM topics
UNION ALL
SELECT 'messages' AS table_name, 'id' AS column_name, COUNT(*) FILTER (WHERE id IS NULL) AS n_null FROM messages
UNION ALL
SELECT 'messages' AS table_name, 'text' AS column_name, COUNT(*) FILTER (WHERE text IS NULL) AS n_null FROM messages
UNION ALL
SELECT 'messages' AS table_name, 'topic' AS column_name, COUNT(*) FILTER (WHERE topic IS NULL) AS n_null FROM messages
UNION ALL
SELECT 'messages' AS table_name, 'created_at' AS column_name, COUNT(*) FILTER (WHERE created_at IS NULL) AS n_null FROM messages
UNION ALL
SELECT 'logs' AS table_name, 'action' AS column_name, COUNT(*) FILTER (WHERE action IS NULL) AS n_null FROM logs
UNION ALL
SELECT 'logs' AS table_name, 'event_time' AS column_name, COUNT(*) FILTER (WHERE event_time IS NULL) AS n_null FROM logs
UNION ALL
SELECT 'logs' AS table_name, 'success' AS column_name, COUNT(*) FILTER (WHERE success IS NULL) AS n_null FROM logs
