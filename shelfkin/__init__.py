"""Text similarity, product recommendations, feature tables and batch models on Apache Spark."""

__version__ = "0.1.0"
