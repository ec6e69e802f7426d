WITH c AS (
  SELECT credit_union, regexp_replace(trim(account_number), '^0+([0-9])', '\1') AS k, upper(trim(account_type)) AS t,
         CASE WHEN regexp_matches(regexp_replace(split_part(trim(account_number), '.', 1), '^0+([0-9])', '\1'), '^[0-9]{1,9}$$')
              THEN CAST(regexp_replace(split_part(trim(account_number), '.', 1), '^0+([0-9])', '\1') AS INTEGER) END AS gl_major
  FROM gl_chart_of_accounts
), n AS (
  SELECT credit_union, k,
         CASE WHEN (t = 'B' AND gl_major BETWEEN 700 AND 899) OR (t = 'I' AND gl_major BETWEEN 200 AND 399) THEN 'Debit'
              WHEN (t = 'B' AND gl_major BETWEEN 900 AND 999) OR (t = 'I' AND gl_major BETWEEN 110 AND 199)
                   OR (t = 'I' AND gl_major BETWEEN 400 AND 499) THEN 'Credit'
              ELSE 'Mixed' END AS nature
  FROM c
), l AS (
  SELECT h.credit_union, h.record_number, h.amount,
         CASE WHEN h.amount > 0 THEN 'Debit' WHEN h.amount < 0 THEN 'Credit' ELSE 'Zero' END AS side, n.nature
  FROM ${ledger} h
  LEFT JOIN n ON n.credit_union = h.credit_union AND n.k = regexp_replace(trim(h.gl_account_number), '^0+([0-9])', '\1')
)
SELECT credit_union, record_number, side,
       (CASE WHEN amount > 0 THEN amount ELSE 0 END)::DECIMAL(15, 2) AS debit_amount,
       (CASE WHEN amount < 0 THEN -amount ELSE 0 END)::DECIMAL(15, 2) AS credit_amount,
       CASE WHEN nature IS NULL OR nature = 'Mixed' OR amount = 0 THEN 'Undefined'
            WHEN side = nature THEN 'Increase' ELSE 'Decrease' END AS effect
FROM l
