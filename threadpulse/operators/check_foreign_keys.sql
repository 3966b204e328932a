-- Non-NULL references naming no parent row, per foreign key.
SELECT 'topics' AS child_table, 'author' AS child_column, CAST(author AS BIGINT) AS missing_value, COUNT(*) AS n_rows
FROM topics AS ch WHERE author IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users AS pa WHERE pa.id = ch.author)
GROUP BY author
UNION ALL
SELECT 'messages' AS child_table, 'topic' AS child_column, CAST(topic AS BIGINT) AS missing_value, COUNT(*) AS n_rows
FROM messages AS ch WHERE topic IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM topics AS pa WHERE pa.id = ch.topic)
GROUP BY topic
UNION ALL
SELECT 'messages' AS child_table, 'author' AS child_column, CAST(author AS BIGINT) AS missing_value, COUNT(*) AS n_rows
FROM messages AS ch WHERE author IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users AS pa WHERE pa.id = ch.author)
GROUP BY author
UNION ALL
SELECT 'logs' AS child_table, 'user_id' AS child_column, CAST(user_id AS BIGINT) AS missing_value, COUNT(*) AS n_rows
FROM logs AS ch WHERE user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users AS pa WHERE pa.id = ch.user_id)
GROUP BY user_id
UNION ALL
SELECT 'logs' AS child_table, 'action' AS child_column, CAST(action AS BIGINT) AS missing_value, COUNT(*) AS n_rows
FROM logs AS ch WHERE action IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM action_type AS pa WHERE pa.id = ch.action)
GROUP BY action
UNION ALL
SELECT 'logs' AS child_table, 'target_type' AS child_column, CAST(target_type AS BIGINT) AS missing_value, COUNT(*) AS n_rows
FROM logs AS ch WHERE target_type IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM target_types AS pa WHERE pa.id = ch.target_type)
GROUP BY target_type
