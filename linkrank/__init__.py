"""Link analysis on Spark: wiki corpus lines in, link graph and damped page ranks out."""

__version__ = "0.1.0"
