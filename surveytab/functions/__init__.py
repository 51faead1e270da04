"""Column-to-Column helpers.  All build native Spark expressions; none is a Python UDF."""
