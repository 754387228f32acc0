SELECT * EXCLUDE (claim_id) FROM ${numbered_predictions} WHERE list_position <= 100
