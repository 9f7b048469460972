-- The 30% test side: id mod 10 in 0, 1, 2; null ids train.
SELECT id, balance, "default", coalesce(((id % 10) + 10) % 10 IN (0, 1, 2), false) AS is_test FROM bank_marketing_v3
