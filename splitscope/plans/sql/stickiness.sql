-- DAU (users of the previous day) over MAU (30 closed days) for each midnight.
WITH d AS (SELECT CAST(20486 + k AS BIGINT) AS dayNumber FROM range(1, 57) t(k)),
m AS (SELECT d.dayNumber, s.projectId, CAST(count(DISTINCT s.userId) AS BIGINT) AS mau
      FROM d JOIN user_sessions s
        ON s.timestamp BETWEEN d.dayNumber * 86400000 - 2592000000 AND d.dayNumber * 86400000
      GROUP BY ALL),
u AS (SELECT d.dayNumber, s.projectId, CAST(count(DISTINCT s.userId) AS BIGINT) AS dau
      FROM d JOIN user_sessions s
        ON s.timestamp >= d.dayNumber * 86400000 - 86400000 AND s.timestamp < d.dayNumber * 86400000
      GROUP BY ALL)
SELECT m.dayNumber, m.projectId, coalesce(u.dau, 0) AS dau, m.mau,
       CAST(coalesce(u.dau, 0) AS DOUBLE) / m.mau AS ratio
FROM m LEFT JOIN u ON u.dayNumber = m.dayNumber AND u.projectId = m.projectId
