WITH r AS (
  SELECT credit_union, account_id, record_date,
         CAST(CASE WHEN last_payment_date IS NULL AND dpd >= 1 THEN 1
                   WHEN dpd IS NULL OR dpd <= 0 THEN 0
                   WHEN dpd <= 30 THEN 2 WHEN dpd <= 60 THEN 3 WHEN dpd <= 90 THEN 4
                   WHEN dpd <= 120 THEN 5 ELSE 6 END AS INTEGER) AS rank
  FROM ${book}
), j AS (
  SELECT a.credit_union, a.account_id, a.rank AS rank_m1, b.rank AS rank_m2
  FROM r a LEFT JOIN r b ON b.credit_union = a.credit_union AND b.account_id = a.account_id AND b.record_date = ${m2}
  WHERE a.record_date = ${m1}
)
SELECT credit_union, account_id, rank_m1, rank_m2,
       CASE WHEN rank_m2 IS NULL THEN 'Paid Off' WHEN rank_m2 > rank_m1 THEN 'Deteriorated'
            WHEN rank_m2 < rank_m1 THEN 'Improved' ELSE 'Unchanged' END AS roll,
       CAST(CASE WHEN rank_m2 > rank_m1 THEN 1 ELSE 0 END AS INTEGER) AS deteriorated
FROM j
