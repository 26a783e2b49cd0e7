"""Domain-independent DataFrame operators that stay parallel under heavy key skew."""
