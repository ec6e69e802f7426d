WITH c AS (
  SELECT credit_union, member_number,
         count(DISTINCT account_id) AS open_accounts,
         count(DISTINCT CASE WHEN upper(trim(discriminator)) = 'S' THEN account_id END) AS savings,
         count(DISTINCT CASE WHEN upper(trim(discriminator)) = 'D' THEN account_id END) AS checking,
         count(DISTINCT CASE WHEN upper(trim(discriminator)) = 'L' THEN account_id END) AS loans,
         count(DISTINCT CASE WHEN upper(trim(discriminator)) = 'C' THEN account_id END) AS certificates
  FROM account WHERE date_closed IS NULL
  GROUP BY credit_union, member_number
), j AS (
  SELECT m.credit_union, m.member_number,
         CAST(coalesce(c.open_accounts, 0) AS BIGINT) AS open_accounts,
         CAST(coalesce(c.savings, 0) AS BIGINT) AS savings,
         CAST(coalesce(c.checking, 0) AS BIGINT) AS checking,
         CAST(coalesce(c.loans, 0) AS BIGINT) AS loans,
         CAST(coalesce(c.certificates, 0) AS BIGINT) AS certificates
  FROM cu_member m LEFT JOIN c ON c.credit_union = m.credit_union AND c.member_number = m.member_number
), k AS (
  SELECT *, CAST((savings > 0)::INT + (checking > 0)::INT + (loans > 0)::INT + (certificates > 0)::INT AS INTEGER) AS kinds_held FROM j
)
SELECT credit_union, member_number, open_accounts, savings, checking, loans, certificates, kinds_held,
       CASE WHEN open_accounts = 0 THEN 'No Products'
            WHEN kinds_held = 1 THEN 'Single Product'
            WHEN kinds_held BETWEEN 2 AND 3 THEN 'Multi Product'
            WHEN kinds_held = 4 THEN 'Full Relationship'
            ELSE 'Unknown' END AS product_mix
FROM k
