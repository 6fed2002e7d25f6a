-- Attempts of HourlyExperimentStats with data start after now - 7 days, newest first.
SELECT CAST(row_number() OVER (ORDER BY startTime DESC, timestamp DESC) AS INTEGER) AS position,
       batchName, startTime, endTime, success, error, timestamp
FROM batch_runs
WHERE batchName = 'HourlyExperimentStats' AND startTime > 1774832400000 - 7 * 86400000
