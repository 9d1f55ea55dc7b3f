"""Readers that load delivered files and stored tables into DataFrames."""
