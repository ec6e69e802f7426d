WITH g AS (
  SELECT credit_union, record_date, count(*) AS loans, sum(balance) AS balance,
         count(*) FILTER (WHERE dpd > 0) AS late_loans,
         coalesce(sum(CASE WHEN dpd > 0 THEN balance END), 0) AS late_balance
  FROM ${book} WHERE record_date IN (${m1}, ${m2})
  GROUP BY credit_union, record_date
)
SELECT credit_union, record_date, loans, balance::DECIMAL(25, 2) AS balance, late_loans,
       late_balance::DECIMAL(25, 2) AS late_balance,
       CASE WHEN loans::DOUBLE <> 0 THEN late_loans::DOUBLE / loans::DOUBLE * 100.0 END AS late_loans_pct,
       CASE WHEN balance::DOUBLE <> 0 THEN late_balance::DOUBLE / balance::DOUBLE * 100.0 END AS late_balance_pct
FROM g
