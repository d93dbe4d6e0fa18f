"""Queries and monthly jobs; every query takes (spark, data_dir)."""
