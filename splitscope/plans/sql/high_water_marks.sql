-- Greatest successful endTime per job.
SELECT batchName, max(endTime) AS highWaterMark FROM batch_runs WHERE success GROUP BY batchName
