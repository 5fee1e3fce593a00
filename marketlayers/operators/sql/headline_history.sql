SELECT * EXCLUDE (hundredths), hundredths / 100 AS avg_change FROM headline_numbers
