"""Supply chain, lot, workforce and customer analytics.

Window partitions in this package do not grow with the record count of a lot, worker or customer.
Inputs are first aggregated by day, month or year, split to isolate hot keys, or limited to the
top N rows.
"""
