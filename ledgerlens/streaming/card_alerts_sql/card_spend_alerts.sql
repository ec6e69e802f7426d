SELECT credit_union, transaction_history_id, account_id, created_timestamp, spend
FROM (
  SELECT *, CAST(sum(abs(total_amount)) OVER (
    PARTITION BY credit_union, account_id ORDER BY created_timestamp
    RANGE BETWEEN INTERVAL 86399999999 MICROSECONDS PRECEDING AND CURRENT ROW) AS DECIMAL(25, 2)) AS spend
  FROM ${journal}
  WHERE void_flag IS DISTINCT FROM 1 AND left(upper(trim(tran_code)), 4) IN ('DRWD', 'TLTC')
) WHERE spend > 1000
