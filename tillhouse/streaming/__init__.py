"""Structured Streaming versions of the batch loads, plus real-time metrics.

Invoices can be backdated by years, so no job sets a watermark and late data is never dropped.
"""
