"""End-to-end jobs composed from the operators: features, training, backtests."""
