"""threadpulse: Spark jobs for forum activity logs.

The library loads forum tables (accounts, topics, messages and the action
log), checks them, generates reproducible synthetic data at any size, keeps a
stored topic-growth series current and produces a gap-free daily activity
report.  Every operator is a plain function from DataFrames to DataFrames so
Catalyst can plan, prune and push down the whole job.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
