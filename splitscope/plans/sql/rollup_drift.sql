-- Keys whose count over sessions seen by the scheduled run differs from a fresh recount.
WITH e AS (SELECT DISTINCT projectId, _id.experimentName AS experimentName, startTime, endTime FROM experiments),
st_s AS (SELECT DISTINCT ON (_id) * FROM user_sessions WHERE (('0x' || substr(_id, 1, 8))::BIGINT) * 1000 <= CAST(hourNumber AS BIGINT) * 3600000 + 14400000),
st_x AS (
  SELECT s.projectId, s.environment, e.experimentName, g.variation, s.hourNumber, s.segments
  FROM st_s s
  JOIN e ON s.projectId = e.projectId AND s.timestamp >= e.startTime
        AND (e.endTime IS NULL OR s.timestamp <= e.endTime)
  JOIN assignments g ON g.projectId = s.projectId AND g.experimentName = e.experimentName
        AND g.userId = s.userId
),
st_u AS (SELECT projectId, environment, experimentName, variation, unnest(segments) AS segment, hourNumber FROM st_x),
st_stats AS (
  SELECT projectId, environment, experimentName, variation, segment, hourNumber,
         CAST(floor(hourNumber / 24) AS BIGINT) AS dayNumber, CAST(count(*) AS BIGINT) AS count,
         sha256(projectId || environment || experimentName || variation || segment || CAST(hourNumber AS VARCHAR)) AS _id
  FROM st_u GROUP BY projectId, environment, experimentName, variation, segment, hourNumber
),
fr_s AS (SELECT DISTINCT ON (_id) * FROM user_sessions WHERE true),
fr_x AS (
  SELECT s.projectId, s.environment, e.experimentName, g.variation, s.hourNumber, s.segments
  FROM fr_s s
  JOIN e ON s.projectId = e.projectId AND s.timestamp >= e.startTime
        AND (e.endTime IS NULL OR s.timestamp <= e.endTime)
  JOIN assignments g ON g.projectId = s.projectId AND g.experimentName = e.experimentName
        AND g.userId = s.userId
),
fr_u AS (SELECT projectId, environment, experimentName, variation, unnest(segments) AS segment, hourNumber FROM fr_x),
fr_stats AS (
  SELECT projectId, environment, experimentName, variation, segment, hourNumber,
         CAST(floor(hourNumber / 24) AS BIGINT) AS dayNumber, CAST(count(*) AS BIGINT) AS count,
         sha256(projectId || environment || experimentName || variation || segment || CAST(hourNumber AS VARCHAR)) AS _id
  FROM fr_u GROUP BY projectId, environment, experimentName, variation, segment, hourNumber
)
SELECT coalesce(a.projectId, b.projectId) AS projectId, coalesce(a.environment, b.environment) AS environment,
       coalesce(a.experimentName, b.experimentName) AS experimentName, coalesce(a.variation, b.variation) AS variation,
       coalesce(a.segment, b.segment) AS segment, coalesce(a.hourNumber, b.hourNumber) AS hourNumber,
       a.count AS storedCount, b.count AS freshCount
FROM st_stats a FULL OUTER JOIN fr_stats b
  ON a.projectId = b.projectId AND a.environment = b.environment AND a.experimentName = b.experimentName
 AND a.variation = b.variation AND a.segment = b.segment AND a.hourNumber = b.hourNumber
WHERE a.count IS DISTINCT FROM b.count
