-- Distinct users and sessions per project, environment and exact segment.
WITH u AS (SELECT projectId, environment, userId, _id, unnest(segments) AS segment FROM user_sessions)
SELECT projectId, environment, segment, CAST(count(DISTINCT userId) AS BIGINT) AS users,
       CAST(count(DISTINCT _id) AS BIGINT) AS sessions
FROM u GROUP BY ALL
