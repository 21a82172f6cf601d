"""Bronze, silver and gold jobs for order and inventory data, built on Spark DataFrames."""

__version__ = "0.1.0"
