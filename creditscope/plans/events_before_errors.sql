SELECT e.event_id AS error_id, e.user_id, b.event_id, b.event_type,
       (epoch_us(e.ts) - epoch_us(b.ts)) / 1e6 AS seconds_before
FROM events e
JOIN events b ON b.user_id = e.user_id AND b.ts < e.ts AND b.ts >= e.ts - INTERVAL 10 MINUTE
WHERE e.event_type = 'error'
