SELECT e.event_id, e.user_id, e.ts, count(*) AS events_7d, coalesce(sum(w.value), 0) AS value_7d
FROM (SELECT *, row_number() OVER () AS n FROM events) e
JOIN events w ON w.user_id = e.user_id AND w.ts <= e.ts AND w.ts > e.ts - INTERVAL 7 DAY
GROUP BY e.n, e.event_id, e.user_id, e.ts
