"""Lazy DataFrame operators.  Every function returns a DataFrame and runs nothing."""
