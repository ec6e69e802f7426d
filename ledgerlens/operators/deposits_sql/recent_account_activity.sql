WITH hit AS (
  SELECT DISTINCT credit_union, account_id FROM ${journal}
  WHERE coalesce(void_flag, 0) <> 1 AND date_actual >= (${as_of} - INTERVAL 90 DAY)::DATE
)
SELECT a.credit_union, a.account_id, h.account_id IS NOT NULL AS recent
FROM account a LEFT JOIN hit h ON h.credit_union = a.credit_union AND h.account_id = a.account_id
