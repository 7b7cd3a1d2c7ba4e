"""Models trained on labels and decisions provided by data stewards."""
