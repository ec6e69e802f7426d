WITH d AS (
  SELECT j.credit_union, j.transaction_history_id, upper(trim(j.tran_code)) AS tran_code, j.total_amount, a.current_balance
  FROM ${journal} j
  LEFT JOIN account a ON a.credit_union = j.credit_union AND a.account_id = j.account_id
  WHERE coalesce(j.void_flag, 0) <> 1 AND j.total_amount <> 0 AND upper(trim(j.tran_code)) IN ('SHDV', 'CTDV')
    AND j.date_effective >= ${dividend_start}
), n AS (
  SELECT *, tran_code = 'SHDV' AND total_amount < 0 AND current_balance > 100 AS ok,
         CAST(abs(total_amount) * 100 AS HUGEINT) AS a_c, CAST(current_balance * 100 AS HUGEINT) AS b_c
  FROM d
)
SELECT credit_union, transaction_history_id, tran_code, total_amount, current_balance,
       CASE WHEN ok THEN ((2 * a_c * 1000000 + b_c) // (2 * b_c))::DECIMAL(38, 0) / 10000 END::DECIMAL(18, 4) AS monthly_rate,
       CASE WHEN ok THEN ((2 * a_c * 12000000 + b_c) // (2 * b_c))::DECIMAL(38, 0) / 10000 END::DECIMAL(18, 4) AS annual_rate
FROM n
