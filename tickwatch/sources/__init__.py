"""Data sources and sinks: Parquet tables, topics, databases and text exports."""
