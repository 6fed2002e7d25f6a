-- Sessions stored after hour start + 3h, per hour.
WITH s AS (SELECT DISTINCT ON (_id) * FROM user_sessions),
l AS (SELECT hourNumber, (('0x' || substr(_id, 1, 8))::BIGINT) * 1000 > CAST(hourNumber AS BIGINT) * 3600000 + 10800000 AS late FROM s)
SELECT hourNumber, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late, CAST(count(*) AS BIGINT) AS total
FROM l GROUP BY hourNumber HAVING count(*) FILTER (WHERE late) > 0
