SELECT credit_union, transaction_history_id, account_id, member_id, upper(trim(tran_code)) AS tran_code,
       total_amount, date_effective, date_actual, void_flag, modified_timestamp,
       date_trunc('month', date_effective)::DATE AS month
FROM ${journal}
