SELECT a.credit_union, a.account_id, a.member_number,
       CASE WHEN trim(a.discriminator) = '' THEN NULL ELSE upper(trim(a.discriminator)) END AS discriminator,
       CASE WHEN trim(a.account_type) = '' THEN NULL ELSE upper(trim(a.account_type)) END AS account_type,
       CASE WHEN trim(a.status) = '' THEN NULL ELSE upper(trim(a.status)) END AS status,
       CASE WHEN trim(a.access_control) = '' THEN NULL ELSE upper(trim(a.access_control)) END AS access_control,
       CASE WHEN trim(a.description) = '' OR upper(trim(a.description)) = '[NULL]' THEN NULL ELSE a.description END AS description,
       coalesce(a.member_number > 0 AND EXISTS (SELECT 1 FROM cu_member m WHERE m.credit_union = a.credit_union
                                                 AND m.member_number = a.member_number), false) AS owner_found,
       a.date_closed IS NULL AS is_open
FROM account a
