"""Models trained with MLlib on transactions, metrics and past decisions."""
