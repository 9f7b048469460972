SELECT e.event_id, e.user_id, e.ts, c.event_id AS click_id, c.ts AS click_ts
FROM (SELECT *, row_number() OVER () AS n FROM events WHERE event_type = 'error') e
LEFT JOIN events c ON c.event_type = 'click' AND c.user_id = e.user_id AND c.ts < e.ts
QUALIFY row_number() OVER (PARTITION BY e.n ORDER BY c.ts DESC NULLS LAST, c.event_id DESC) = 1
