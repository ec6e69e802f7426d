SELECT credit_union,
       CAST(date_trunc('month', application_date) AS DATE) AS month,
       coalesce(loan_type_description, 'Unknown') AS loan_type,
       CASE WHEN u IN ('102', '103', '104', '105', '106', '107', '108', '109') THEN 'ONLINE'
            WHEN u = 'SYS' THEN 'SYSTEM/AUTOMATED'
            WHEN regexp_full_match(u, '[0-9]{1,2}') THEN 'IN-BRANCH'
            WHEN u IS NOT NULL THEN 'STAFF_ASSISTED'
            ELSE 'UNKNOWN' END AS channel,
       count(*) AS applications,
       count(*) FILTER (o = 1) AS approved,
       count(*) FILTER (o = 2) AS denied,
       count(*) FILTER (o = 3) AS withdrawn,
       count(*) FILTER (o = 4) AS incomplete,
       count(*) FILTER (o = 0) AS pending,
       count(*) FILTER (funded_flag = 1) AS funded,
       CAST(coalesce(sum(loan_amount), 0) AS DECIMAL(25, 2)) AS requested,
       avg(action_date - application_date) AS avg_days
FROM (SELECT *, nullif(upper(trim(created_by_userid)), '') AS u,
             list_position([coalesce(status_approved_flag, 0), coalesce(status_adverse_action_flag, 0),
                            coalesce(status_withdrawn_flag, 0), coalesce(status_incomplete_flag, 0), 1], 1) % 5 AS o
      FROM loan_application)
GROUP BY ALL
