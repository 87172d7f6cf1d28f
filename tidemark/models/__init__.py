"""Statistical models fitted to prices and quotes."""
