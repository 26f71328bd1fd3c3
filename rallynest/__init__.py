"""Match-graph analytics, rental price modelling and training-corpus preparation on Apache Spark."""

__version__ = "0.2.0"
