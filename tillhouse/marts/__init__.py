"""The six data marts, their publishing logic, and the dashboard queries that read them."""
