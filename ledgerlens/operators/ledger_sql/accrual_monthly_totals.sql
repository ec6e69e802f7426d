WITH cat AS (
  SELECT * REPLACE (upper(trim(category)) AS category) FROM account_types WHERE upper(trim(category)) IN ('LOAN', 'CERT')
), roles AS (
  SELECT DISTINCT credit_union, category, regexp_replace(trim(div_int_acct), '^0+([0-9])', '\1') AS k, 'paid' AS role FROM cat
  WHERE div_int_acct IS NOT NULL AND trim(div_int_acct) <> ''
  UNION
  SELECT DISTINCT credit_union, category, regexp_replace(trim(accrual_acct), '^0+([0-9])', '\1') AS k, 'accrual' AS role FROM cat
  WHERE accrual_acct IS NOT NULL AND trim(accrual_acct) <> ''
), l AS (
  SELECT h.*, r.category, r.role FROM ${ledger} h
  JOIN roles r ON r.credit_union = h.credit_union AND r.k = regexp_replace(trim(h.gl_account_number), '^0+([0-9])', '\1')
  WHERE CASE WHEN trim(h.status) = '' THEN NULL ELSE upper(trim(h.status)) END <> 'D'
)
SELECT credit_union, category, role, date_trunc('month', effective_date)::DATE AS month,
       sum(amount)::DECIMAL(25, 2) AS total, count(DISTINCT batch_number) AS batches, count(*) AS lines,
       min(effective_date) AS first_date, max(effective_date) AS last_date
FROM l GROUP BY credit_union, category, role, date_trunc('month', effective_date)::DATE
