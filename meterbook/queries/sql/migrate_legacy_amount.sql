SELECT * FROM old_amounts
