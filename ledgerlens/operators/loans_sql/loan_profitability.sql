WITH j AS (
  SELECT a.credit_union, a.account_id,
         (coalesce(l.interest_ytd, 0) + coalesce(l.interest_lytd, 0))::DECIMAL(18, 2) AS interest,
         (coalesce(l.late_fees_ytd, 0) + coalesce(l.late_fees_lytd, 0))::DECIMAL(18, 2) AS fees,
         l.opening_balance AS ob, l.interest_rate AS rate,
         CAST(${as_of} - coalesce(l.funded_date, a.date_opened) AS BIGINT) AS days
  FROM account a JOIN account_loan l ON l.credit_union = a.credit_union AND l.account_id = a.account_id
), n AS (
  SELECT *,
         CAST(interest * 100 AS HUGEINT) AS i_c,
         CAST(ob * 100 AS HUGEINT) AS ob_c,
         CAST(rate * 10000 AS HUGEINT) AS r_c
  FROM j
), e AS (
  SELECT *,
         CASE WHEN ob > 0 AND rate > 0 AND days > 0
              THEN (((2 * ob_c * r_c * days) + 365000000) // 730000000)::DECIMAL(38, 0) / 100
              ELSE 0 END::DECIMAL(18, 2) AS expected_interest
  FROM n
)
SELECT credit_union, account_id, interest, fees, (interest + fees)::DECIMAL(18, 2) AS revenue,
       CASE WHEN ob IS NULL OR ob = 0 THEN 0::DECIMAL(18, 3)
            ELSE (sign(i_c) * sign(ob_c) * ((2 * abs(i_c) * 100000 + abs(ob_c)) // (2 * abs(ob_c))))::DECIMAL(38, 0) / 1000
       END::DECIMAL(18, 3) AS yield_pct,
       expected_interest,
       CASE WHEN expected_interest = 0 THEN NULL
            ELSE (sign(i_c) * sign(expected_interest) * ((2 * abs(i_c) * 10000 + abs(CAST(expected_interest * 100 AS HUGEINT)))
                  // (2 * abs(CAST(expected_interest * 100 AS HUGEINT)))))::DECIMAL(38, 0) / 100
       END::DECIMAL(18, 2) AS actual_vs_expected_pct
FROM e
