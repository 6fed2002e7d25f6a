-- Buckets each scheduled job still has to compute at now = 1774832400000.
WITH j AS (SELECT * FROM (VALUES ('HourlyExperimentStats', 3600000, 3), ('MonthlyActiveUsers', 86400000, 1),
                                  ('DailyPerformanceMetrics', 86400000, 1)) t(batchName, iv, off)),
m AS (SELECT batchName, max(endTime) AS hwm FROM batch_runs WHERE success GROUP BY batchName),
p AS (SELECT j.batchName, CAST(j.iv AS BIGINT) AS iv,
             coalesce(m.hwm, CAST((floor(1774832400000 / j.iv) - j.off) * j.iv AS BIGINT)) AS f,
             CAST(1774832400000 - j.off * j.iv AS BIGINT) AS lim
      FROM j LEFT JOIN m ON m.batchName = j.batchName)
SELECT batchName, s AS bucketStart, s + iv AS bucketEnd
FROM p, LATERAL (SELECT unnest(generate_series(f, lim, iv)) AS s) g
WHERE f <= lim
