"""Statistical and machine learning models of the market."""
