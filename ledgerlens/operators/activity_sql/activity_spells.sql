WITH p AS (
  SELECT credit_union, account_id, date_actual AS day, count(*) AS n FROM ${journal}
  WHERE coalesce(void_flag, 0) <> 1 AND date_actual <= ${as_of} GROUP BY ALL
), days AS (
  SELECT credit_union, account_id, unnest(generate_series(min(day), ${as_of}, INTERVAL 1 DAY))::DATE AS day
  FROM p GROUP BY credit_union, account_id
), seen AS (
  SELECT d.credit_union, d.account_id, d.day, coalesce(p.n, 0) AS n,
         d.day - max(p.day) OVER (PARTITION BY d.credit_union, d.account_id ORDER BY d.day) <= 90 AS active
  FROM days d LEFT JOIN p ON p.credit_union = d.credit_union AND p.account_id = d.account_id AND p.day = d.day
), runs AS (
  SELECT *, row_number() OVER (PARTITION BY credit_union, account_id ORDER BY day)
            - row_number() OVER (PARTITION BY credit_union, account_id, active ORDER BY day) AS run
  FROM seen
)
SELECT credit_union, account_id, CASE WHEN active THEN 'Active' ELSE 'Idle' END AS state,
       min(day) AS start_date, max(day) AS end_date, count(*)::INTEGER AS days, sum(n)::BIGINT AS postings
FROM runs GROUP BY credit_union, account_id, active, run
