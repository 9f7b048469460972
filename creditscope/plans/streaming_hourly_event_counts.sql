SELECT date_trunc('hour', ts) AS hour, event_type, count(*) AS events, coalesce(sum(value), 0) AS total_value
FROM events
WHERE ts IS NOT NULL
GROUP BY ALL
