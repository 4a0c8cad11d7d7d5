"""Data model: page layouts, topics, code labels and table schemas."""
