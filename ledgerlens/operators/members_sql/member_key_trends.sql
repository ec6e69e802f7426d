WITH a AS (
  SELECT credit_union, member_number,
         sum(current_balance) AS s, count(current_balance) AS n,
         sum(CASE WHEN upper(trim(discriminator)) IN ('S', 'D', 'C') THEN current_balance END) AS dep,
         sum(CASE WHEN upper(trim(discriminator)) = 'L' THEN current_balance END) AS loan
  FROM account GROUP BY credit_union, member_number
)
SELECT m.credit_union, m.member_number,
       CASE WHEN m.member_number > 0 AND m.all_accounts_closed = 0 AND m.inactive_flag IS NOT NULL
                 AND upper(trim(m.inactive_flag)) <> 'I' THEN 'Active' ELSE 'Inactive' END AS member_status,
       m.join_date, m.modified_timestamp,
       CASE WHEN a.n > 0 THEN
         CAST((CASE WHEN a.s < 0 THEN -1 ELSE 1 END)
              * ((2 * abs(CAST(a.s * 100 AS HUGEINT)) * 10000 + a.n) // (2 * a.n)) AS DECIMAL(38, 0)) / 1000000
       END::DECIMAL(18, 6) AS avg_balance,
       CAST(a.s AS DECIMAL(25, 2)) AS total_balance,
       CAST(coalesce(a.dep, 0) AS DECIMAL(25, 2)) AS deposits,
       CAST(coalesce(a.loan, 0) AS DECIMAL(25, 2)) AS loans,
       CASE WHEN m.all_accounts_closed = 1 THEN 'Yes' ELSE 'No' END AS accounts_closed
FROM cu_member m LEFT JOIN a ON a.credit_union = m.credit_union AND a.member_number = m.member_number
