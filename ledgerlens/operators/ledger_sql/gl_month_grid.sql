WITH act AS (
  SELECT credit_union, regexp_replace(trim(gl_account_number), '^0+([0-9])', '\1') AS k, date_trunc('month', effective_date)::DATE AS month,
         count(*) AS lines, sum(amount) AS net
  FROM ${ledger} WHERE effective_date >= ${ledger_start}
  GROUP BY ALL
), acct AS (
  SELECT credit_union, regexp_replace(trim(account_number), '^0+([0-9])', '\1') AS k, min(account_number) AS account_number
  FROM gl_chart_of_accounts WHERE upper(trim(account_type)) IN ('B', 'I') GROUP BY ALL
), months AS (
  SELECT unnest(generate_series(${grid_start}, date_trunc('month', ${as_of})::DATE, INTERVAL 1 MONTH))::DATE AS month
)
SELECT a.credit_union, a.account_number, m.month,
       coalesce(x.lines, 0)::BIGINT AS lines, coalesce(x.net, 0)::DECIMAL(25, 2) AS net
FROM acct a CROSS JOIN months m
LEFT JOIN act x ON x.credit_union = a.credit_union AND x.k = a.k AND x.month = m.month
