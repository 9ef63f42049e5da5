SELECT * FROM old_costs
