"""Reusable DataFrame transformations. The date is a column, so each handles any number of days at once."""
