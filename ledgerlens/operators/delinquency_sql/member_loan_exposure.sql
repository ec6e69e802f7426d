WITH e AS (
  SELECT s.credit_union, a.member_number, s.balance, CAST(s.record_date - s.next_payment_date AS INTEGER) AS dpd
  FROM (SELECT DISTINCT * FROM eom_loan WHERE record_date = ${m2} AND date_closed IS NULL AND balance > 0) s
  JOIN account a ON a.credit_union = s.credit_union AND a.account_id = s.account_id
)
SELECT credit_union, member_number, count(*) AS loans, sum(balance)::DECIMAL(25, 2) AS balance,
       coalesce(sum(CASE WHEN dpd > 0 THEN balance END), 0)::DECIMAL(25, 2) AS late_balance,
       max(dpd) AS worst_dpd, count(*) FILTER (WHERE dpd > 0) AS late_loans,
       count(*) FILTER (WHERE dpd > 0) > 1 AS several_late
FROM e GROUP BY credit_union, member_number
