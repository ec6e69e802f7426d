WITH g AS (
  SELECT credit_union, record_date, count(*) AS loans, sum(balance) AS balance,
         count(*) FILTER (WHERE dpd > 0) AS late_loans,
         coalesce(sum(CASE WHEN dpd > 0 THEN balance END), 0) AS late_balance
  FROM ${book} WHERE record_date IN (${m1}, ${m2})
  GROUP BY credit_union, record_date
), p AS (
  SELECT credit_union,
         coalesce(sum(loans) FILTER (WHERE record_date = ${m1}), 0) AS loans_1,
         coalesce(sum(balance) FILTER (WHERE record_date = ${m1}), 0) AS balance_1,
         coalesce(sum(late_loans) FILTER (WHERE record_date = ${m1}), 0) AS late_loans_1,
         coalesce(sum(late_balance) FILTER (WHERE record_date = ${m1}), 0) AS late_balance_1,
         coalesce(sum(loans) FILTER (WHERE record_date = ${m2}), 0) AS loans_2,
         coalesce(sum(balance) FILTER (WHERE record_date = ${m2}), 0) AS balance_2,
         coalesce(sum(late_loans) FILTER (WHERE record_date = ${m2}), 0) AS late_loans_2,
         coalesce(sum(late_balance) FILTER (WHERE record_date = ${m2}), 0) AS late_balance_2
  FROM g GROUP BY credit_union
)
SELECT credit_union,
       (loans_2 - loans_1)::BIGINT AS loans_delta,
       (balance_2 - balance_1)::DECIMAL(25, 2) AS balance_delta,
       (late_loans_2 - late_loans_1)::BIGINT AS late_loans_delta,
       (late_balance_2 - late_balance_1)::DECIMAL(25, 2) AS late_balance_delta,
       CASE WHEN late_balance_1::DOUBLE <> 0
            THEN (late_balance_2 - late_balance_1)::DECIMAL(25, 2)::DOUBLE / late_balance_1::DOUBLE * 100.0 END AS late_balance_change_pct,
       CASE WHEN late_loans_1::DOUBLE <> 0
            THEN (late_loans_2 - late_loans_1)::DOUBLE / late_loans_1::DOUBLE * 100.0 END AS late_loans_change_pct
FROM p
