"""Column functions. All except the HTML title parser use built-in Spark expressions."""
