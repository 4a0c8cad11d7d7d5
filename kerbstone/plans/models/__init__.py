"""Models fitted to the telemetry: ratings, predictions, styles, matches and anomalies."""
