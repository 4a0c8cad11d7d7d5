"""Message delivery: publishing, dead letters, retries and delivery metrics."""
