WITH parts AS (
  SELECT credit_union, entity_id,
         CASE WHEN trim(name_first) = '' OR upper(trim(name_first)) = '[NULL]' THEN NULL ELSE trim(name_first) END AS f,
         CASE WHEN trim(name_middle) = '' OR upper(trim(name_middle)) = '[NULL]' THEN NULL ELSE trim(name_middle) END AS m,
         CASE WHEN trim(name_last) = '' OR upper(trim(name_last)) = '[NULL]' THEN NULL ELSE trim(name_last) END AS l
  FROM entity
), caps AS (
  SELECT credit_union, entity_id,
         upper(left(f, 1)) || lower(substring(f, 2)) AS first_name,
         upper(left(m, 1)) || lower(substring(m, 2)) AS middle_name,
         upper(left(l, 1)) || lower(substring(l, 2)) AS last_name
  FROM parts
)
SELECT credit_union, entity_id, first_name, middle_name, last_name,
       CASE WHEN last_name IS NULL THEN NULL
            WHEN first_name IS NULL THEN last_name
            WHEN middle_name IS NOT NULL THEN first_name || ' ' || middle_name || ' ' || last_name
            ELSE first_name || ' ' || last_name END AS full_name
FROM caps
