WITH v AS (
  SELECT *, regexp_replace(trim(gl_account_number), '^0+([0-9])', '\1') AS account_number,
         date_trunc('month', effective_date)::DATE AS month,
         coalesce(upper(trim(status)) NOT IN ('D', ''), false) AS counts
  FROM gl_history
), ends AS (
  SELECT DISTINCT date_trunc('month', modified_timestamp)::DATE AS known_month FROM gl_history
), known AS (
  SELECT k.known_month, v.credit_union, v.record_number, v.account_number, v.month, v.amount, v.counts
  FROM ends k JOIN v ON v.modified_timestamp < k.known_month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY k.known_month, v.credit_union, v.record_number
                             ORDER BY v.version DESC, v.modified_timestamp DESC) = 1
), keys AS (
  SELECT DISTINCT credit_union, account_number, month FROM v
), sums AS (
  SELECT q.credit_union, q.account_number, q.month, e.known_month, count(k.record_number) AS lines,
         coalesce(sum(k.amount), 0)::DECIMAL(25, 2) AS total
  FROM keys q CROSS JOIN ends e
  LEFT JOIN known k ON k.counts AND k.known_month = e.known_month AND k.credit_union = q.credit_union
       AND k.account_number = q.account_number AND k.month = q.month
  GROUP BY ALL
), steps AS (
  SELECT *, lag(lines, 1, 0) OVER w AS lines_before, lag(total, 1, 0) OVER w AS total_before
  FROM sums WINDOW w AS (PARTITION BY credit_union, account_number, month ORDER BY known_month)
)
SELECT credit_union, account_number, month, known_month, lines, total, (total - total_before)::DECIMAL(25, 2) AS change
FROM steps WHERE lines <> lines_before OR total <> total_before
