"""Data quality: profiling the export, verifying the warehouse, and watching the loads."""
