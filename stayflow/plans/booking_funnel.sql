WITH l AS (SELECT client, ts, method = 'POST' AND status BETWEEN 200 AND 299 AS done, split_part(path, '?', 1) AS page FROM request_log),
s AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY client ORDER BY ts) > INTERVAL 30 MINUTE, true) AS begins FROM l),
v AS (SELECT *, sum(begins::INT) OVER (PARTITION BY client ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM s),
c AS (SELECT client, visit, min(ts) AS began, min(ts) FILTER (done AND page = '/api/cottages/availability') AS checked FROM v GROUP BY ALL),
b AS (SELECT c.client, c.visit, c.began, c.checked, min(v.ts) FILTER (done AND page = '/api/bookings' AND ts >= checked) AS booked
      FROM c JOIN v USING (client, visit) GROUP BY ALL),
p AS (SELECT b.began, b.checked, b.booked, count(*) FILTER (done AND page = '/api/payments/verify-payment' AND ts >= booked) > 0 AS paid
      FROM b JOIN v USING (client, visit) GROUP BY b.client, b.visit, b.began, b.checked, b.booked)
SELECT began::DATE AS day, count(*) AS visits, count(checked) AS checked, count(booked) AS booked, count(*) FILTER (paid) AS paid
FROM p GROUP BY day
