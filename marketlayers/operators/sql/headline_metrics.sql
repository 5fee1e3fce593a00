FROM headline_texts
