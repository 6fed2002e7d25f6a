-- Latest attempt in the 7 days before now = 1774832400000 per scheduled job; healthy when none.
WITH j AS (SELECT * FROM (VALUES ('HourlyExperimentStats'), ('MonthlyActiveUsers'), ('DailyPerformanceMetrics')) t(batchName)),
r AS (SELECT *, row_number() OVER (PARTITION BY batchName ORDER BY startTime DESC, timestamp DESC) AS rk
      FROM batch_runs WHERE startTime > 1774832400000 - 604800000)
SELECT j.batchName, coalesce(r.success, true) AS healthy, r.startTime AS lastStart
FROM j LEFT JOIN r ON r.batchName = j.batchName AND r.rk = 1
