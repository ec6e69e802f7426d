SELECT credit_union, record_number,
       CAST(year(effective_date) AS INTEGER) AS year,
       CAST(quarter(effective_date) AS INTEGER) AS quarter,
       CAST(month(effective_date) AS INTEGER) AS month,
       strftime(effective_date, '%Y-%m') AS period,
       strftime(effective_date, '%B') AS month_name,
       strftime(effective_date, '%A') AS day_name,
       CAST(day(effective_date) AS INTEGER) AS day,
       CAST(isodow(effective_date) AS INTEGER) AS weekday,
       CAST(weekofyear(effective_date) AS INTEGER) AS iso_week,
       CAST(dayofyear(effective_date) AS INTEGER) AS day_of_year,
       isodow(effective_date) >= 6 AS is_weekend,
       CAST(CASE WHEN day(effective_date) <= 7 THEN 1 WHEN day(effective_date) <= 14 THEN 2
                 WHEN day(effective_date) <= 21 THEN 3 ELSE 4 END AS INTEGER) AS week_of_month
FROM ${ledger}
