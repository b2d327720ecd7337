"""A Bronze, Silver and Gold data lake for job posting feeds, built on PySpark."""

__version__ = "0.1.0"
