SELECT credit_union, gl_account_number, date_trunc('month', effective_date)::DATE AS month,
       count(*)::BIGINT AS lines,
       sum(CASE WHEN amount < 0 THEN amount ELSE 0 END)::DECIMAL(25, 2) AS debits,
       sum(CASE WHEN amount > 0 THEN amount ELSE 0 END)::DECIMAL(25, 2) AS credits,
       sum(amount)::DECIMAL(25, 2) AS net,
       sum(abs(amount))::DECIMAL(25, 2) AS gross
FROM ${ledger}
WHERE effective_date >= ${ledger_start}
GROUP BY credit_union, gl_account_number, date_trunc('month', effective_date)::DATE
