"""The star schema: building, merging and maintaining the dimension and fact tables."""
