SELECT credit_union,
       member_number,
       coalesce(member_number > 0, false) AS is_valid,
       coalesce(upper(trim(inactive_flag)) = 'I', false) AS is_inactive,
       CASE WHEN all_accounts_closed = 1 THEN 'All Closed'
            WHEN all_accounts_closed = 0 THEN 'Has Open Accounts'
            ELSE 'Unknown/NULL' END AS accounts_closed,
       CASE WHEN member_number > 0 AND member_type IS NOT NULL AND all_accounts_closed = 0
                 AND inactive_flag IS NOT NULL AND upper(trim(inactive_flag)) <> 'I'
            THEN 'Active' ELSE 'Inactive' END AS member_status,
       CASE WHEN upper(trim(inactive_flag)) = 'I' THEN 'Inactive' ELSE 'Active' END AS member_flag_status
FROM cu_member
