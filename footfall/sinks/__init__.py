"""Report file writers, and the Parquet table layouts that persist job state between runs."""
