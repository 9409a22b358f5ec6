"""LLM training data preparation: ingestion, cleaning, search, mixing and packing.

Each module implements one DataFrame operator, and ``jobs`` runs them on a folder of tables.
Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import leafledger

# Pickle by value to ship the code with each task, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(leafledger)
