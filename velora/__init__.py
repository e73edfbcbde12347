"""Spark-native trip analytics: typed ingest under data contracts, auditable
cleaning, trip features, profiling and exploratory statistics, drift checks,
time-ordered model training, batch and streaming scoring and windowed
monitoring of predictions.

Every operator takes and returns DataFrames; jobs in ``velora.plans`` compose
them over the trip tables and ``velora.streaming`` runs the same logic on
streams.
"""

__version__ = "0.1.0"
