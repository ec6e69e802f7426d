SELECT credit_union, member_number,
       count(DISTINCT account_id) AS total,
       count(DISTINCT CASE WHEN date_closed IS NOT NULL THEN account_id END) AS closed,
       count(DISTINCT CASE WHEN last_activity IS NULL OR last_activity < (${as_of} - INTERVAL 90 DAY)::DATE THEN account_id END) AS dormant,
       count(DISTINCT account_id) > 1 AS has_several
FROM account
WHERE upper(trim(discriminator)) IN ('S', 'D', 'C', 'U') AND member_number > 0
GROUP BY credit_union, member_number
