"""General-purpose DataFrame operators that give exact results and stay distributed under key skew."""
