-- MAU for each midnight of 3 Feb .. 30 Mar 2026.
WITH d AS (SELECT CAST(20486 + k AS BIGINT) AS dayNumber FROM range(1, 57) t(k)),
c AS (
  SELECT d.dayNumber, s.projectId, CAST(count(DISTINCT s.userId) AS BIGINT) AS count
  FROM d JOIN user_sessions s
    ON s.timestamp BETWEEN d.dayNumber * 86400000 - 2592000000 AND d.dayNumber * 86400000
  GROUP BY ALL
)
SELECT dayNumber, projectId, strftime(DATE '1970-01-01' + CAST(dayNumber AS INTEGER), '%d-%m-%Y') AS date, count,
       sha256(strftime(DATE '1970-01-01' + CAST(dayNumber AS INTEGER), '%d-%m-%Y') || projectId) AS _id
FROM c
