SELECT DISTINCT model FROM usage_cost
