WITH a AS (
  SELECT credit_union, entity_id, CAST(year(${as_of}) - year(dob) AS INTEGER) AS age, gender FROM entity
)
SELECT credit_union, entity_id, age,
       CASE WHEN age BETWEEN 0 AND 17 THEN '0-17'
            WHEN age BETWEEN 18 AND 25 THEN '18-25'
            WHEN age BETWEEN 26 AND 35 THEN '26-35'
            WHEN age BETWEEN 36 AND 45 THEN '36-45'
            WHEN age BETWEEN 46 AND 55 THEN '46-55'
            WHEN age BETWEEN 56 AND 65 THEN '56-65'
            WHEN age BETWEEN 66 AND 75 THEN '66-75'
            WHEN age BETWEEN 76 AND 85 THEN '76-85'
            WHEN age > 85 THEN '85+'
            ELSE 'Unknown' END AS age_band,
       CASE upper(trim(gender)) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
            WHEN 'N' THEN 'Non-Binary' WHEN 'O' THEN 'Opt Out' ELSE 'Unknown' END AS gender_label
FROM a
