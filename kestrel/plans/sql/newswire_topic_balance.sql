-- Wires per topic of wire_topics (0 if none), one row for null or unknown topics, and 1 + the largest topic.
WITH c AS (SELECT topic, count(*) AS n FROM newswires GROUP BY topic),
k AS (SELECT CAST(max(topic) + 1 AS INTEGER) AS n_classes FROM newswires)
SELECT t.topic_id, t.topic_name, CAST(coalesce(c.n, 0) AS BIGINT) AS n, k.n_classes
FROM wire_topics t LEFT JOIN c ON c.topic = t.topic_id CROSS JOIN k
UNION ALL
SELECT CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR),
       CAST(coalesce((SELECT sum(n) FROM c WHERE topic IS NULL OR topic NOT IN (SELECT topic_id FROM wire_topics)), 0) AS BIGINT),
       (SELECT n_classes FROM k)
