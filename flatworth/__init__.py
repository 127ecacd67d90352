"""Clean, profile, model and price apartment sale listings on Spark."""

__version__ = "0.1.0"
