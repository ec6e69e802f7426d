WITH links AS (
  SELECT x.credit_union, 'account' AS table_name, 'member_number' AS column_name, x.member_number IS NULL AS no_value,
         EXISTS (FROM cu_member o WHERE o.credit_union = x.credit_union AND o.member_number = x.member_number) AS found FROM account x
  UNION ALL
  SELECT x.credit_union, 'eft_card_file' AS table_name, 'member_number' AS column_name, x.member_number IS NULL AS no_value,
         EXISTS (FROM cu_member o WHERE o.credit_union = x.credit_union AND o.member_number = x.member_number) AS found FROM eft_card_file x
  UNION ALL
  SELECT x.credit_union, 'loan_application' AS table_name, 'member_number' AS column_name, x.member_number IS NULL AS no_value,
         EXISTS (FROM cu_member o WHERE o.credit_union = x.credit_union AND o.member_number = x.member_number) AS found FROM loan_application x
  UNION ALL
  SELECT x.credit_union, 'account_loan' AS table_name, 'account_id' AS column_name, x.account_id IS NULL AS no_value,
         EXISTS (FROM account o WHERE o.credit_union = x.credit_union AND o.account_id = x.account_id) AS found FROM account_loan x
  UNION ALL
  SELECT x.credit_union, 'loan_application' AS table_name, 'account_id' AS column_name, x.account_id IS NULL AS no_value,
         EXISTS (FROM account o WHERE o.credit_union = x.credit_union AND o.account_id = x.account_id) AS found FROM loan_application x
  UNION ALL
  SELECT x.credit_union, 'transaction_history' AS table_name, 'account_id' AS column_name, x.account_id IS NULL AS no_value,
         EXISTS (FROM account o WHERE o.credit_union = x.credit_union AND o.account_id = x.account_id) AS found FROM transaction_history x
  UNION ALL
  SELECT x.credit_union, 'eom_loan' AS table_name, 'account_id' AS column_name, x.account_id IS NULL AS no_value,
         EXISTS (FROM account o WHERE o.credit_union = x.credit_union AND o.account_id = x.account_id) AS found FROM eom_loan x
  UNION ALL
  SELECT x.credit_union, 'loan_deferment' AS table_name, 'account_id' AS column_name, x.account_id IS NULL AS no_value,
         EXISTS (FROM account o WHERE o.credit_union = x.credit_union AND o.account_id = x.account_id) AS found FROM loan_deferment x
  UNION ALL
  SELECT x.credit_union, 'loan_skip_payment' AS table_name, 'account_id' AS column_name, x.account_id IS NULL AS no_value,
         EXISTS (FROM account o WHERE o.credit_union = x.credit_union AND o.account_id = x.account_id) AS found FROM loan_skip_payment x
  UNION ALL
  SELECT x.credit_union, 'collection_history' AS table_name, 'account_id' AS column_name, x.account_id IS NULL AS no_value,
         EXISTS (FROM account o WHERE o.credit_union = x.credit_union AND o.account_id = x.account_id) AS found FROM collection_history x
  UNION ALL
  SELECT x.credit_union, 'cu_member' AS table_name, 'member_entity_id' AS column_name, x.member_entity_id IS NULL AS no_value,
         EXISTS (FROM entity o WHERE o.credit_union = x.credit_union AND o.entity_id = x.member_entity_id) AS found FROM cu_member x
  UNION ALL
  SELECT x.credit_union, 'phone_number' AS table_name, 'entity_id' AS column_name, x.entity_id IS NULL AS no_value,
         EXISTS (FROM entity o WHERE o.credit_union = x.credit_union AND o.entity_id = x.entity_id) AS found FROM phone_number x
  UNION ALL
  SELECT x.credit_union, 'transaction_history' AS table_name, 'gl_chart_of_account_id' AS column_name, x.gl_chart_of_account_id IS NULL AS no_value,
         EXISTS (FROM gl_chart_of_accounts o WHERE o.credit_union = x.credit_union AND o.record_number = x.gl_chart_of_account_id) AS found FROM transaction_history x
  UNION ALL
  SELECT x.credit_union, 'gl_history', 'gl_account_number', x.gl_account_number IS NULL,
         EXISTS (FROM gl_chart_of_accounts o WHERE o.credit_union = x.credit_union
                 AND regexp_replace(trim(o.account_number), '^0+([0-9])', '\1') = regexp_replace(trim(x.gl_account_number), '^0+([0-9])', '\1'))
  FROM gl_history x
)
SELECT credit_union, table_name, column_name, count(*) AS "rows", count(*) FILTER (no_value) AS "empty",
       count(*) FILTER (NOT no_value AND NOT found) AS orphans
FROM links GROUP BY ALL
