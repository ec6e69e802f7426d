WITH a AS (
  SELECT DISTINCT credit_union, account_id, current_balance, date_opened, date_closed FROM account
  WHERE upper(trim(discriminator)) IN ('S', 'D', 'C', 'U') AND member_number > 0
), p AS (
  SELECT credit_union, account_id, date_effective AS day, sum(total_amount) AS amount FROM ${journal}
  WHERE coalesce(void_flag, 0) <> 1 AND date_effective >= date_trunc('year', ${as_of}) GROUP BY ALL
), every AS (
  SELECT unnest(generate_series(date_trunc('year', ${as_of})::DATE, ${as_of}, INTERVAL 1 DAY))::DATE AS day
), d AS (
  SELECT a.*, e.day, coalesce(p.amount, 0) AS amount FROM a CROSS JOIN every e
  LEFT JOIN p ON p.credit_union = a.credit_union AND p.account_id = a.account_id AND p.day = e.day
), later AS (
  SELECT credit_union, account_id, sum(amount) AS amount FROM p WHERE day > ${as_of} GROUP BY ALL
), b AS (
  SELECT d.*, d.current_balance - coalesce(l.amount, 0)
              - coalesce(sum(d.amount) OVER (PARTITION BY d.credit_union, d.account_id ORDER BY d.day
                                             ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS balance
  FROM d LEFT JOIN later l ON l.credit_union = d.credit_union AND l.account_id = d.account_id
)
SELECT credit_union, account_id, date_trunc('month', day)::DATE AS month, count(*)::INTEGER AS days,
       sum(balance)::DOUBLE / count(*) AS average, min(balance)::DECIMAL(25, 2) AS lowest
FROM b WHERE day >= coalesce(date_opened, day) AND day <= coalesce(date_closed, day)
GROUP BY credit_union, account_id, date_trunc('month', day)::DATE
