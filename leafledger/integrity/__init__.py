"""Data integrity rules, applied as pre-write validation and as full-table audits."""
