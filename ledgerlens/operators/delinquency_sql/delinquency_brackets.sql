SELECT credit_union, account_id, record_date,
       CAST(CASE WHEN dpd IS NULL THEN NULL WHEN dpd < 0 THEN 0 ELSE dpd END AS INTEGER) AS days_late,
       CAST(CASE WHEN last_payment_date IS NULL AND dpd >= 1 THEN 1
                 WHEN dpd IS NULL OR dpd <= 0 THEN 0
                 WHEN dpd <= 30 THEN 2 WHEN dpd <= 60 THEN 3 WHEN dpd <= 90 THEN 4
                 WHEN dpd <= 120 THEN 5 ELSE 6 END AS INTEGER) AS rank
FROM ${book}
