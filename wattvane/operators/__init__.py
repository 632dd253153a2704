"""General-purpose ``DataFrame -> DataFrame`` operators that are robust to key skew."""
