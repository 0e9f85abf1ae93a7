"""End-to-end batch jobs. Each takes a SparkSession and a folder of tables."""
