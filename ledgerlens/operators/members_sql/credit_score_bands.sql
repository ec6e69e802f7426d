SELECT credit_union, entity_id, credit_score,
       CASE WHEN credit_score IS NULL OR credit_score = 0 THEN 'No Score'
            WHEN credit_score BETWEEN 1 AND 579 THEN 'Very Poor'
            WHEN credit_score BETWEEN 580 AND 669 THEN 'Fair'
            WHEN credit_score BETWEEN 670 AND 739 THEN 'Good'
            WHEN credit_score BETWEEN 740 AND 799 THEN 'Very Good'
            WHEN credit_score >= 800 THEN 'Exceptional'
            ELSE 'Unknown' END AS score_band,
       coalesce(credit_score > 0, false) AS has_score
FROM entity
