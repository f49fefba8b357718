"""Store, validate and analyse model evaluation results with Apache Spark."""

__version__ = "0.1.0"
