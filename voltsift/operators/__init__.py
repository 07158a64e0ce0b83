"""DataFrame transformations. They do not access storage paths or create a SparkSession."""
