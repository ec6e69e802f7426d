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
), grid AS (
  SELECT a.credit_union, a.account_number, m.month,
         coalesce(x.lines, 0)::BIGINT AS lines, coalesce(x.net, 0)::DECIMAL(25, 2) AS net
  FROM acct a CROSS JOIN months m
  LEFT JOIN act x ON x.credit_union = a.credit_union AND x.k = a.k AND x.month = m.month
), used AS (
  SELECT * FROM grid WHERE lines > 0 AND month < date_trunc('month', ${as_of})
  QUALIFY count(*) OVER (PARTITION BY credit_union, account_number) >= 12
), u AS (
  SELECT credit_union, account_number, ((s[(len(s) + 1) // 2] + s[len(s) // 2 + 1]) * 0.5)::DECIMAL(25, 4) AS usual
  FROM (SELECT credit_union, account_number, list_sort(list(net)) AS s FROM used GROUP BY credit_union, account_number)
), d AS (
  SELECT credit_union, account_number, usual, ((s[(len(s) + 1) // 2] + s[len(s) // 2 + 1]) * 0.5)::DECIMAL(25, 4) AS spread
  FROM (SELECT credit_union, account_number, usual, list_sort(list(abs(net - usual))) AS s
        FROM used JOIN u USING (credit_union, account_number) GROUP BY credit_union, account_number, usual)
)
SELECT credit_union, account_number, month, net, usual, spread, abs(net - usual) > 10 * spread AS unusual
FROM used JOIN d USING (credit_union, account_number)
