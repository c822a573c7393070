"""Sources and sinks: Parquet inputs, delimited text feeds, versioned outputs and synthetic data."""
