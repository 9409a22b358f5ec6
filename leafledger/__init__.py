"""Spark jobs for a leaf-crop grower's record keeping, data quality checks and analytics.

Workers harvest lots, harvests are delivered and deliveries are sold. Each domain package provides
DataFrame transformations and a ``jobs`` module that runs them on a folder of Parquet tables.
"""

__version__ = "0.1.0"
