"""Bank-statement analytics and credit decisions on Apache Spark."""
