WITH b AS (
  SELECT credit_union, date_trunc('month', date_actual)::DATE AS month,
         CASE WHEN upper(trim(tran_code)) LIKE 'DRWDA%' THEN 'ATM'
              WHEN upper(trim(tran_code)) LIKE 'DRWD%' THEN 'Debit'
              WHEN upper(trim(tran_code)) LIKE 'TLTC%' THEN 'Credit' END AS channel,
         member_id, account_id, abs(total_amount) AS amt
  FROM ${journal}
  WHERE date_actual >= ${card_start}
), g AS (
  SELECT credit_union, month, channel, count(DISTINCT member_id) AS members, count(DISTINCT account_id) AS accounts,
         count(*) AS postings, sum(amt) AS total
  FROM b WHERE channel IS NOT NULL
  GROUP BY credit_union, month, channel
)
SELECT credit_union, month, channel, members, accounts, postings,
       ((((2 * CAST(total * 100 AS HUGEINT)) * 10000 + postings) // (2 * postings))::DECIMAL(38, 0) / 1000000)::DECIMAL(18, 6) AS abs_mean,
       total::DECIMAL(25, 2) AS abs_sum
FROM g
