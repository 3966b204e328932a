-- One quality summary row per check and column, zero failures included.
SELECT 'not_null' AS "check", 'users' AS table_name, 'id' AS column_name, COUNT(*) FILTER (WHERE id IS NULL) AS n_bad_rows, CAST(NULL AS BIGINT) AS n_values FROM users
UNION ALL
SELECT 'not_null' AS "check", 'users' AS table_name, 'username' AS column_name, COUNT(*) FILTER (WHERE username IS NULL) AS n_bad_rows, CAST(NULL AS BIGINT) AS n_values FROM users
UNION ALL
SELECT 'not_null' AS "check", 'users' AS table_name, 'created_at' AS column_name, COUNT(*) FILTER (WHERE created_at IS NULL) AS n_bad_rows, CAST(NULL AS BIGINT) AS n_values FROM users
UNION ALL
SELECT 'not_null' AS "check", 'topics' AS table_name, 'id' AS column_name, COUNT(*) FILTER (WHERE id IS NULL) AS n_bad_rows, CAST(NULL AS BIGINT) AS n_values FROM topics
UNION ALL
SELECT 'not_null' AS "check", 'topics' AS table_name, 'text' AS column_name, COUNT(*) FILTER (WHERE text IS NULL) AS n_bad_rows, CAST(NULL AS BIGINT) AS n_values FROM topics
UNION ALL
SELECT 'not_null' AS "check", 'topics' AS table_name, 'author' AS column_name, COUNT(*) FILTER (WHERE author IS NULL) AS n_bad_rows, CAST(NULL AS BIGINT) AS n_values FROM topics
UNION ALL
SELECT 'not_null' AS "check", 'topics' AS table_name, 'deleted' AS column_name, COUNT(*) FILTER (WHERE deleted IS NULL) AS n_bad_rows, CAST(NULL AS BIGINT) AS n_values FROM topics
UNION ALL
SELECT 'not_null' AS "check", 'topics' AS table_name, 'created_at' AS column_name, COUNT(*) FILTER (WHERE created_at IS NULL) AS n_bad_rows, CAST(NULL AS BIGINT) AS n_values FROM topics
UNION ALL
SELECT 'not_null' AS "check", 'messages' AS table_name, 'id' AS column_name, COUNT(*) FILTER (WHERE id IS NULL) AS n_bad_rows, CAST(NULL AS BIGINT) AS n_values FROM messages
UNION ALL
SELECT 'not_null' AS "check", 'messages' AS table_name, 'text' AS column_name, COUNT(*) FILTER (WHERE text IS NULL) AS n_bad_rows, CAST(NULL AS BIGINT) AS n_values FROM messages
UNION ALL
SELECT 'not_null' AS "check", 'messages' AS table_name, 'topic' AS column_name, COUNT(*) FILTER (WHERE topic IS NULL) AS n_bad_rows, CAST(NULL AS BIGINT) AS n_values FROM messages
UNION ALL
SELECT 'not_null' AS "check", 'messages' AS table_name, 'created_at' AS column_name, COUNT(*) FILTER (WHERE created_at IS NULL) AS n_bad_rows, CAST(NULL AS BIGINT) AS n_values FROM messages
UNION ALL
SELECT 'not_null' AS "check", 'logs' AS table_name, 'action' AS column_name, COUNT(*) FILTER (WHERE action IS NULL) AS n_bad_rows, CAST(NULL AS BIGINT) AS n_values FROM logs
UNION ALL
SELECT 'not_null' AS "check", 'logs' AS table_name, 'event_time' AS column_name, COUNT(*) FILTER (WHERE event_time IS NULL) AS n_bad_rows, CAST(NULL AS BIGINT) AS n_values FROM logs
UNION ALL
SELECT 'not_null' AS "check", 'logs' AS table_name, 'success' AS column_name, COUNT(*) FILTER (WHERE success IS NULL) AS n_bad_rows, CAST(NULL AS BIGINT) AS n_values FROM logs
UNION ALL
SELECT 'unique', 'users', 'id', CAST(COALESCE(SUM(n), 0) AS BIGINT), COUNT(*) FROM (SELECT COUNT(*) AS n FROM users WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'unique', 'users', 'username', CAST(COALESCE(SUM(n), 0) AS BIGINT), COUNT(*) FROM (SELECT COUNT(*) AS n FROM users WHERE username IS NOT NULL GROUP BY username HAVING COUNT(*) > 1)
UNION ALL
SELECT 'unique', 'topics', 'id', CAST(COALESCE(SUM(n), 0) AS BIGINT), COUNT(*) FROM (SELECT COUNT(*) AS n FROM topics WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'unique', 'messages', 'id', CAST(COALESCE(SUM(n), 0) AS BIGINT), COUNT(*) FROM (SELECT COUNT(*) AS n FROM messages WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'foreign_key', 'topics', 'author', COUNT(*), COUNT(DISTINCT author) FROM topics AS ch WHERE author IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users AS pa WHERE pa.id = ch.author)
UNION ALL
SELECT 'foreign_key', 'messages', 'topic', COUNT(*), COUNT(DISTINCT topic) FROM messages AS ch WHERE topic IS NOT NULL AND NOT EXISTS (SELECT 1 FROM topics AS pa WHERE pa.id = ch.topic)
UNION ALL
SELECT 'foreign_key', 'messages', 'author', COUNT(*), COUNT(DISTINCT author) FROM messages AS ch WHERE author IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users AS pa WHERE pa.id = ch.author)
UNION ALL
SELECT 'foreign_key', 'logs', 'user_id', COUNT(*), COUNT(DISTINCT user_id) FROM logs AS ch WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users AS pa WHERE pa.id = ch.user_id)
UNION ALL
SELECT 'foreign_key', 'logs', 'action', COUNT(*), COUNT(DISTINCT action) FROM logs AS ch WHERE action IS NOT NULL AND NOT EXISTS (SELECT 1 FROM action_type AS pa WHERE pa.id = ch.action)
UNION ALL
SELECT 'foreign_key', 'logs', 'target_type', COUNT(*), COUNT(DISTINCT target_type) FROM logs AS ch WHERE target_type IS NOT NULL AND NOT EXISTS (SELECT 1 FROM target_types AS pa WHERE pa.id = ch.target_type)
