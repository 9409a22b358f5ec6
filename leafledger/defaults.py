"""Default job arguments, fixed so that runs are reproducible."""

from datetime import date

# Date of the last accounting close, used as the current date in all date rules.
AS_OF = date(2026, 2, 28)

SEED = 42
