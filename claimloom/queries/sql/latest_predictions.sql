SELECT * FROM ${numbered_predictions} WHERE list_position <= 20
