"""Analyses of spend, prices, keys, balances and import history."""
