-- ln(balance + |min| + 1) for every first-extract row.
SELECT id, balance, ln(balance + abs((SELECT min(balance) FROM bank_marketing)) + 1) AS balance_log FROM bank_marketing
