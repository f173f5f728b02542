"""Reusable DataFrame transformations and the Spark ML stages built on them."""
