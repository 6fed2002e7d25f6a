-- Distinct users and sessions per project and UTC day.
SELECT projectId, DATE '1970-01-01' + CAST(floor(timestamp / 86400000) AS INTEGER) AS day,
       CAST(count(DISTINCT userId) AS BIGINT) AS users, CAST(count(DISTINCT _id) AS BIGINT) AS sessions
FROM user_sessions GROUP BY ALL
