SELECT * EXCLUDE (body) FROM responses WHERE reason IS NOT NULL
