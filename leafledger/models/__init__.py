"""Statistical models of harvests and sales, each fitted with Spark on its full training set."""
