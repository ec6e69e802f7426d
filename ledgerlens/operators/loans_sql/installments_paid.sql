WITH j AS (
  SELECT a.credit_union, a.account_id, l.number_of_payments AS term, l.payments_per_year AS ppy,
         a.date_opened, a.date_closed, CAST(${as_of} - a.date_opened AS BIGINT) AS days
  FROM account a JOIN account_loan l ON l.credit_union = a.credit_union AND l.account_id = a.account_id
)
SELECT credit_union, account_id, term,
       CAST(CASE WHEN term IS NULL OR term <= 0 OR date_opened IS NULL THEN NULL
                 WHEN date_closed IS NOT NULL THEN term
                 ELSE least(greatest(CASE WHEN ppy > 0 THEN floor(days * ppy / 365.0) ELSE floor(days / 30.0) END, 0), term)
            END AS INTEGER) AS installments_paid
FROM j
