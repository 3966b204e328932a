-- All pairs of topics with a common writer; the job may miss up to a tenth of them.
WITH writers AS (SELECT DISTINCT topic, author FROM messages WHERE topic IS NOT NULL AND author IS NOT NULL),
sizes AS (SELECT topic, count(*) AS n FROM writers GROUP BY topic),
pairs AS (SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS n_shared
          FROM writers a JOIN writers b ON a.author = b.author AND a.topic < b.topic GROUP BY ALL)
SELECT topic_a, topic_b, n_shared, n_shared / (x.n + y.n - n_shared) AS similarity
FROM pairs JOIN sizes x ON x.topic = topic_a JOIN sizes y ON y.topic = topic_b
WHERE n_shared / (x.n + y.n - n_shared) >= 0.3
