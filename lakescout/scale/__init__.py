"""Join, window and checkpoint utilities that are robust to data skew."""
