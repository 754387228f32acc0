(SELECT row_number() OVER (ORDER BY ts DESC, claim_id, decision, risk_score)::INT AS list_position,
   ts AS event_time, claim_id, decision, risk_score
 FROM ${log})
