-- Storage-minus-client time spread per UTC day of client time.
WITH s AS (SELECT DISTINCT ON (_id) * FROM user_sessions),
l AS (SELECT CAST(floor(timestamp / 86400000) AS BIGINT) AS day,
             (('0x' || substr(_id, 1, 8))::BIGINT) * 1000 - timestamp AS lag FROM s)
SELECT day, CAST(count(*) AS BIGINT) AS sessions, max(lag) AS maxLag, min(lag) AS minLag,
       CAST(count(*) FILTER (WHERE lag > 3600000) AS BIGINT) AS over1h,
       CAST(count(*) FILTER (WHERE lag > 86400000) AS BIGINT) AS over1d
FROM l GROUP BY day
