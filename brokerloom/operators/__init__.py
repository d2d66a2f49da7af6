"""Reusable DataFrame transformations: parsing, casting, merging, and skew-resistant joins and windows."""
