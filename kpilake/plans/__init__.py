"""Jobs over a lake root: each takes (spark, root) and returns a DataFrame built from its tables."""
