"""Column expressions used by the jobs. All are built-in Spark expressions (no Python per row),
except the content fingerprint, which runs as an Arrow-batched pandas UDF."""
