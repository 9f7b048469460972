-- First-extract rows with a balance and a non-null default.
SELECT id, balance, "default" FROM bank_marketing WHERE balance IS NOT NULL AND "default" IS NOT NULL
