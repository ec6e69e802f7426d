WITH p AS (
  SELECT j.credit_union, j.account_id, j.total_amount AS amt, date_trunc('month', j.date_effective)::DATE AS month
  FROM ${journal} j
  JOIN account a ON a.credit_union = j.credit_union AND a.account_id = j.account_id
  WHERE coalesce(j.void_flag, 0) <> 1 AND year(j.date_effective) = year(${as_of})
    AND upper(trim(a.discriminator)) IN ('S', 'D', 'C', 'U') AND a.member_number > 0
), f AS (
  SELECT credit_union, account_id, month, count(*) AS postings,
         coalesce(sum(CASE WHEN amt > 0 THEN amt END), 0) AS credits,
         coalesce(sum(CASE WHEN amt < 0 THEN amt END), 0) AS debits
  FROM p GROUP BY credit_union, account_id, month
)
SELECT f.credit_union, f.account_id, a.member_number,
       CASE WHEN upper(trim(a.discriminator)) = '' THEN NULL ELSE upper(trim(a.discriminator)) END AS discriminator,
       a.account_type, f.month, f.postings::BIGINT AS postings,
       f.credits::DECIMAL(25, 2) AS credits, f.debits::DECIMAL(25, 2) AS debits,
       (f.credits + f.debits)::DECIMAL(25, 2) AS net,
       (a.current_balance - sum(f.credits + f.debits) OVER (PARTITION BY f.credit_union, f.account_id ORDER BY f.month DESC
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(25, 2) AS opening_balance
FROM f JOIN account a ON a.credit_union = f.credit_union AND a.account_id = f.account_id
