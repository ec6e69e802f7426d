WITH p AS (
  SELECT j.credit_union, a.member_number, j.date_actual AS d
  FROM ${journal} j
  JOIN account a ON a.credit_union = j.credit_union AND a.account_id = j.account_id
  WHERE a.member_number IS NOT NULL
), g AS (
  SELECT credit_union, member_number, min(d) AS first_date, max(d) AS last_date,
         count(*) FILTER (WHERE d >= (${as_of} - INTERVAL 30 DAY)::DATE) AS n30,
         count(*) FILTER (WHERE d >= (${as_of} - INTERVAL 90 DAY)::DATE) AS n90,
         count(*) FILTER (WHERE d >= (${as_of} - INTERVAL 12 MONTH)::DATE) AS n12
  FROM p GROUP BY credit_union, member_number
)
SELECT credit_union, member_number, first_date, last_date,
       CAST(${as_of} - last_date AS INTEGER) AS days_since_last,
       n30 > 0 AS active_30d, n90 > 0 AS active_90d,
       CAST((CASE WHEN n30 > 0 THEN 20 ELSE 0 END) + (CASE WHEN n30 > 5 THEN 10 ELSE 0 END)
            + (CASE WHEN n12 > 52 THEN 20 ELSE 0 END) AS INTEGER) AS activity_score
FROM g
