CASE WHEN risk_score >= 0.99 THEN 'DECLINE' WHEN risk_score >= 0.90 THEN 'REVIEW' ELSE 'APPROVE' END
