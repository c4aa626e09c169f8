"""Price-regime analytics for five-minute electricity markets, on Apache Spark."""
