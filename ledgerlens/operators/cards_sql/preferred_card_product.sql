WITH h AS (
  SELECT credit_union, member_number,
         max(CASE WHEN upper(trim(card_type)) = 'D' THEN 1 ELSE 0 END) AS d,
         max(CASE WHEN upper(trim(card_type)) = 'DI' THEN 1 ELSE 0 END) AS di,
         max(CASE WHEN upper(trim(card_type)) = 'A' THEN 1 ELSE 0 END) AS a,
         max(CASE WHEN upper(trim(card_type)) = 'PC' THEN 1 ELSE 0 END) AS pc,
         max(CASE WHEN upper(trim(card_type)) = 'C' THEN 1 ELSE 0 END) AS c
  FROM eft_card_file WHERE member_number IS NOT NULL
  GROUP BY credit_union, member_number
)
SELECT credit_union, member_number,
       CASE WHEN d = 1 THEN 'D' WHEN di = 1 THEN 'DI' WHEN a = 1 THEN 'A' END AS best_debit,
       CASE WHEN pc = 1 THEN 'PC' WHEN c = 1 THEN 'C' END AS best_credit
FROM h
