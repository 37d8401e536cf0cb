"""Built-in queries. Each takes a SparkSession and a landing folder and returns a DataFrame."""
