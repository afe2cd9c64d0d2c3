"""Used-car listing prices on Spark: from raw feeds to marts, reports, streams and models."""

__version__ = "0.1.0"
