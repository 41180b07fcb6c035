"""Cost, usage and conversation analytics for the logs of an LLM API proxy, on Apache Spark."""

__version__ = "0.1.0"
