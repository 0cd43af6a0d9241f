"""Relational operators that Spark does not provide, designed to be robust to key skew."""
