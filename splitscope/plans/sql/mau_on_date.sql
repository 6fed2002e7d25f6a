-- Stored MAU rows for the label 01-03-2026 (T = 1772323200000).
SELECT projectId, '01-03-2026' AS date, CAST(count(DISTINCT userId) AS BIGINT) AS count
FROM user_sessions
WHERE timestamp BETWEEN 1772323200000 - 2592000000 AND 1772323200000
GROUP BY projectId
