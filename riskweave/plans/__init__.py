"""Whole jobs over a folder of tables; each returns its main result DataFrame."""
