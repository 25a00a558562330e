"""Reusable DataFrame transformations that process all users at once."""
