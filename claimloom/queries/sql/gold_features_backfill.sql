WITH claims AS ${claims},
${featured}
SELECT ${gold_columns} FROM featured
