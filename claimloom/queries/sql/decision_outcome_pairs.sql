SELECT * EXCLUDE (provider_id, positive) FROM ${pairs}
