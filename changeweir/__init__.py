"""Change-data curation and data-quality jobs for Apache Spark."""

__version__ = "0.1.0"
