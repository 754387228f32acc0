WITH claims AS ${on_time_claims},
${featured}
SELECT ${gold_columns} FROM featured
