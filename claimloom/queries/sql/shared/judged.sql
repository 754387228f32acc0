(SELECT * FROM ${pairs} WHERE outcome IS NOT NULL AND risk_score BETWEEN 0 AND 1)
