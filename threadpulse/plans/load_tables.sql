-- Staged rows and rows breaking a constraint per table; the load happens only if none do.
WITH c AS (
SELECT 'users' AS table_name, COUNT(*) AS n_staged, COUNT(*) FILTER (WHERE id IS NULL OR username IS NULL OR created_at IS NULL OR id IN (SELECT id FROM users WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1) OR username IN (SELECT username FROM users WHERE username IS NOT NULL GROUP BY username HAVING COUNT(*) > 1)) AS n_bad FROM users AS t
UNION ALL
SELECT 'topics' AS table_name, COUNT(*) AS n_staged, COUNT(*) FILTER (WHERE id IS NULL OR text IS NULL OR author IS NULL OR deleted IS NULL OR created_at IS NULL OR id IN (SELECT id FROM topics WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1) OR NOT EXISTS (SELECT 1 FROM users u WHERE u.id = t.author)) AS n_bad FROM topics AS t
UNION ALL
SELECT 'messages' AS table_name, COUNT(*) AS n_staged, COUNT(*) FILTER (WHERE id IS NULL OR text IS NULL OR topic IS NULL OR created_at IS NULL OR id IN (SELECT id FROM messages WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1) OR NOT EXISTS (SELECT 1 FROM topics p WHERE p.id = t.topic) OR (author IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = t.author))) AS n_bad FROM messages AS t
UNION ALL
SELECT 'logs' AS table_name, COUNT(*) AS n_staged, COUNT(*) FILTER (WHERE action IS NULL OR event_time IS NULL OR success IS NULL OR (user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = t.user_id)) OR NOT EXISTS (SELECT 1 FROM action_type a WHERE a.id = t.action) OR (target_type IS NOT NULL AND NOT EXISTS (SELECT 1 FROM target_types g WHERE g.id = t.target_type))) AS n_bad FROM logs AS t
)
SELECT table_name, n_staged, n_bad, (SELECT SUM(n_bad) FROM c) = 0 AS loaded,
       CASE WHEN (SELECT SUM(n_bad) FROM c) = 0 THEN n_staged ELSE 0 END AS n_rows
FROM c
