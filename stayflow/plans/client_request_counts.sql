WITH l AS (SELECT DISTINCT * FROM request_log)
SELECT client, (ts AT TIME ZONE 'UTC')::DATE AS date, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE status >= 400)::BIGINT AS errors,
       count(*) FILTER (WHERE status = 429)::BIGINT AS throttled
FROM l GROUP BY ALL
