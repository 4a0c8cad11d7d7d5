"""Gold layer: racing analytics at sample, lap, stint and session grain."""
