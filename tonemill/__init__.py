"""Sentiment analysis of star-rated reviews on Apache Spark."""

__version__ = "0.1.0"
