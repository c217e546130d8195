"""PySpark jobs for texts, ratings, shopping baskets, route graphs and streams of posts."""

__version__ = "0.1.0"
