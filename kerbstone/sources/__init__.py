"""Data sources and sinks: tables, topics, the schema registry and databases."""
