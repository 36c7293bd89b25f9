"""Read inputs and write tables, reports, logs and models on any Hadoop-compatible file system."""
