WITH p AS (
  SELECT j.credit_union, j.account_id, j.transaction_history_id AS id, j.total_amount AS amt,
         date_trunc('month', j.date_effective)::DATE AS month
  FROM ${journal} j
  JOIN account a ON a.credit_union = j.credit_union AND a.account_id = j.account_id
  WHERE coalesce(j.void_flag, 0) <> 1 AND year(j.date_effective) = year(${as_of})
    AND upper(trim(a.discriminator)) IN ('S', 'D', 'C', 'U') AND a.member_number > 0
), g AS (
  SELECT credit_union, account_id, month,
         count(DISTINCT id) AS postings,
         count(DISTINCT CASE WHEN amt > 0 THEN id END) AS deposits,
         count(DISTINCT CASE WHEN amt < 0 THEN id END) AS withdrawals,
         coalesce(sum(CASE WHEN amt > 0 THEN amt END), 0) AS credits,
         coalesce(sum(CASE WHEN amt < 0 THEN amt END), 0) AS debits
  FROM p GROUP BY credit_union, account_id, month
)
SELECT credit_union, account_id, month, postings, deposits, withdrawals,
       credits::DECIMAL(25, 2) AS credits, debits::DECIMAL(25, 2) AS debits,
       (credits + debits)::DECIMAL(25, 2) AS net
FROM g
