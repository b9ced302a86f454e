"""Persisted price and weather tables, the loads that populate them and the tables derived from them."""
