"""Multi-step jobs that write to the database. Each is safe to rerun after an interruption."""
