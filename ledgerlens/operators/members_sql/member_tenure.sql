WITH t AS (
  SELECT credit_union, member_number, join_date, CAST(${as_of} - join_date AS INTEGER) AS days_member FROM cu_member
)
SELECT credit_union, member_number,
       CAST(year(join_date) AS INTEGER) AS join_year,
       CAST(quarter(join_date) AS INTEGER) AS join_quarter,
       CAST(month(join_date) AS INTEGER) AS join_month,
       days_member,
       CASE WHEN days_member < 183 THEN '1. Recent (0-6 months)'
            WHEN days_member < 365 THEN '2. New (6-12 months)'
            WHEN days_member < 1095 THEN '3. Established (1-3 years)'
            WHEN days_member < 1825 THEN '4. Mature (3-5 years)'
            ELSE '5. Veteran (5+ years)' END AS tenure_band
FROM t
