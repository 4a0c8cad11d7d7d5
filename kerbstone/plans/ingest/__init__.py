"""Consumer-side ingestion of broker messages into the bronze tables."""
