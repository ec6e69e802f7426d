WITH rows AS (
  SELECT j.credit_union,
         coalesce(regexp_replace(trim(c.account_number), '^0+([0-9])', '\1'), 'UNKNOWN') AS account_number,
         CAST(date_trunc('month', j.date_effective) AS DATE) AS month, 1 AS p, j.total_amount AS posted, 0 AS l, 0 AS booked
  FROM ${journal} j
  LEFT JOIN (SELECT credit_union, record_number, max(account_number) AS account_number
             FROM gl_chart_of_accounts GROUP BY ALL) c
    ON c.credit_union = j.credit_union AND c.record_number = j.gl_chart_of_account_id
  WHERE j.void_flag IS DISTINCT FROM 1
  UNION ALL
  SELECT credit_union, regexp_replace(trim(gl_account_number), '^0+([0-9])', '\1'),
         CAST(date_trunc('month', effective_date) AS DATE), 0, 0, 1, amount
  FROM ${ledger} WHERE upper(trim(status)) <> 'D' AND trim(status) <> ''
)
SELECT credit_union, account_number, month,
       CAST(sum(p) AS BIGINT) AS postings, CAST(sum(posted) AS DECIMAL(25, 2)) AS posted,
       CAST(sum(l) AS BIGINT) AS lines, CAST(sum(booked) AS DECIMAL(25, 2)) AS booked,
       CAST(sum(booked) - sum(posted) AS DECIMAL(25, 2)) AS difference,
       CASE WHEN sum(l) = 0 THEN 'Only Posted' WHEN sum(p) = 0 THEN 'Only Booked'
            WHEN sum(booked) = sum(posted) THEN 'Matched' ELSE 'Different' END AS state
FROM rows GROUP BY ALL
