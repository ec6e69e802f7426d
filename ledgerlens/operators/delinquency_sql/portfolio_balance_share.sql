WITH b AS (SELECT * FROM ${book}),
t AS (
  SELECT credit_union, record_date, sum(balance) AS total,
         sum(CASE WHEN dpd > 0 THEN balance END) AS late_total
  FROM b GROUP BY credit_union, record_date
)
SELECT b.credit_union, b.account_id, b.record_date,
       CASE WHEN t.total::DOUBLE <> 0 THEN b.balance::DOUBLE / t.total::DOUBLE END AS share,
       CASE WHEN b.dpd > 0 AND t.late_total::DOUBLE <> 0 THEN b.balance::DOUBLE / t.late_total::DOUBLE END AS late_share
FROM b JOIN t ON t.credit_union = b.credit_union AND t.record_date = b.record_date
