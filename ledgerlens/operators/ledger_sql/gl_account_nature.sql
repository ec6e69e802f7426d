WITH c AS (
  SELECT credit_union, account_number, upper(trim(account_type)) AS t,
         CASE WHEN regexp_matches(regexp_replace(split_part(trim(account_number), '.', 1), '^0+([0-9])', '\1'), '^[0-9]{1,9}$$')
              THEN CAST(regexp_replace(split_part(trim(account_number), '.', 1), '^0+([0-9])', '\1') AS INTEGER) END AS gl_major
  FROM gl_chart_of_accounts
)
SELECT credit_union, account_number, gl_major,
       CASE WHEN (t = 'B' AND gl_major BETWEEN 700 AND 899) OR (t = 'I' AND gl_major BETWEEN 200 AND 399) THEN 'Debit'
            WHEN (t = 'B' AND gl_major BETWEEN 900 AND 999) OR (t = 'I' AND gl_major BETWEEN 110 AND 199)
                 OR (t = 'I' AND gl_major BETWEEN 400 AND 499) THEN 'Credit'
            ELSE 'Mixed' END AS nature,
       coalesce((t = 'B' AND gl_major BETWEEN 860 AND 899) OR (t = 'I' AND gl_major BETWEEN 110 AND 199), false) AS high_activity
FROM c
