WITH t AS (
  SELECT DISTINCT credit_union, entity_id, dob, nullif(nullif(lower(trim(email1)), ''), '[null]') AS mail,
         nullif(nullif(lower(trim(name_first)), ''), '[null]') || ' ' || nullif(nullif(lower(trim(name_last)), ''), '[null]') AS name
  FROM entity
)
SELECT a.credit_union, a.entity_id, b.entity_id AS other_id, levenshtein(a.name, b.name)::INTEGER AS edits,
       coalesce(a.dob = b.dob, false) AS same_dob, coalesce(a.mail = b.mail, false) AS same_email
FROM t a JOIN t b ON a.credit_union = b.credit_union AND a.entity_id < b.entity_id AND (a.dob = b.dob OR a.mail = b.mail)
WHERE levenshtein(a.name, b.name) <= 2
