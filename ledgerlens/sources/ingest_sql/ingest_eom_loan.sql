SELECT credit_union, account_id, record_date, upper(trim(account_type)) AS account_type, balance,
       next_payment_date, date_closed, record_date = last_day(record_date) AS is_month_end,
       CAST(record_date - next_payment_date AS INTEGER) AS dpd
FROM ${eom}
