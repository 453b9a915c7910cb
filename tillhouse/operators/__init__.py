"""General-purpose DataFrame operators that preserve exact results and parallelism under data skew."""
