"""Usage and cost analytics for metered APIs, on Apache Spark."""
