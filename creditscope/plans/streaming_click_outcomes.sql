SELECT c.event_id AS click_id, o.event_id AS outcome_id, c.user_id, o.event_type AS outcome_type,
       (epoch_us(o.ts) - epoch_us(c.ts)) / 1e6 AS seconds_after
FROM events c
JOIN events o ON o.user_id = c.user_id AND o.ts > c.ts AND o.ts <= c.ts + INTERVAL 1 HOUR
WHERE c.event_type = 'click' AND o.event_type IN ('purchase', 'error')
