"""Standard reports, yield and tenure lookups, and their SQL interface."""
