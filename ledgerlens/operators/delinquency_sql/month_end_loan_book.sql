SELECT credit_union, account_id, record_date, member_number, balance, dpd FROM ${book}
