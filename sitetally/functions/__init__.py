"""String, datetime and numeric column expressions that use only built-in Spark functions."""
