WITH c AS (
  SELECT credit_union, member_number, max(date_closed) AS last_any FROM account GROUP BY credit_union, member_number
), j AS (
  SELECT m.credit_union, m.member_number,
         CASE WHEN m.all_accounts_closed = 1 THEN c.last_any END AS last_closed, m.join_date
  FROM cu_member m LEFT JOIN c ON c.credit_union = m.credit_union AND c.member_number = m.member_number
), d AS (SELECT *, CAST(last_closed - join_date AS INTEGER) AS days_to_attrition FROM j)
SELECT credit_union, member_number, last_closed, days_to_attrition,
       CASE WHEN days_to_attrition IS NULL THEN NULL
            WHEN days_to_attrition < 90 THEN 'Early (0-3 months)'
            WHEN days_to_attrition < 365 THEN 'Short (3-12 months)'
            WHEN days_to_attrition < 1095 THEN 'Medium (1-3 years)'
            WHEN days_to_attrition < 1825 THEN 'Long (3-5 years)'
            ELSE 'Very Long (5+ years)' END AS attrition_band
FROM d
