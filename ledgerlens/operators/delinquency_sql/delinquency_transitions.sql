WITH r AS (
  SELECT credit_union, account_id, record_date,
         CAST(CASE WHEN last_payment_date IS NULL AND dpd >= 1 THEN 1
                   WHEN dpd IS NULL OR dpd <= 0 THEN 0
                   WHEN dpd <= 30 THEN 2 WHEN dpd <= 60 THEN 3 WHEN dpd <= 90 THEN 4
                   WHEN dpd <= 120 THEN 5 ELSE 6 END AS INTEGER) AS rank
  FROM ${book}
), p AS (
  SELECT *, lag(rank) OVER (PARTITION BY credit_union, account_id ORDER BY record_date) AS previous_rank FROM r
)
SELECT credit_union, account_id, record_date, rank, previous_rank,
       CASE WHEN previous_rank IS NULL THEN 'New' WHEN rank > previous_rank THEN 'Deteriorated'
            WHEN rank < previous_rank THEN 'Improved' ELSE 'Unchanged' END AS movement
FROM p
