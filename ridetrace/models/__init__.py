"""Statistical models of ride times, late transfers, delay and demand."""
