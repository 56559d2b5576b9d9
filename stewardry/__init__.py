"""Data-quality, warehouse-loading and panel analytics operators built on Spark DataFrames."""
