"""growthwatch: child growth monitoring analytics on Spark.

Loads flat measurement exports incrementally into normalised tables, cleans them,
classifies z-scores into nutrition bands, builds a star schema and reports
stunting, wasting, underweight and overweight prevalence against targets.
"""

__version__ = "0.1.0"
