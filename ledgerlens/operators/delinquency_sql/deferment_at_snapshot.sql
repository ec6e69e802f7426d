WITH b AS (SELECT credit_union, account_id, record_date FROM ${book}),
c AS (
  SELECT b.credit_union, b.account_id, b.record_date, d.start_date, d.end_deferment_date,
         row_number() OVER (PARTITION BY b.credit_union, b.account_id, b.record_date
                            ORDER BY d.start_date DESC, d.end_deferment_date IS NULL DESC,
                                     d.end_deferment_date DESC, d.created_timestamp DESC) AS rn
  FROM b JOIN loan_deferment d ON d.credit_union = b.credit_union AND d.account_id = b.account_id
  WHERE d.start_date <= b.record_date AND (d.end_deferment_date IS NULL OR d.end_deferment_date >= b.record_date)
)
SELECT b.credit_union, b.account_id, b.record_date, c.start_date IS NOT NULL AS has_deferment,
       c.start_date AS deferment_start, c.end_deferment_date AS deferment_end,
       CAST(coalesce(c.end_deferment_date, b.record_date) - c.start_date AS INTEGER) AS duration_days
FROM b LEFT JOIN c ON c.credit_union = b.credit_union AND c.account_id = b.account_id
                  AND c.record_date = b.record_date AND c.rn = 1
