"""Utilities for handling data skew, where one instrument accounts for a large share of all rows."""
