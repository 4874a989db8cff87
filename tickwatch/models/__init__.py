"""Statistical and machine learning models that extend the per-instrument mean and standard deviation baseline."""
