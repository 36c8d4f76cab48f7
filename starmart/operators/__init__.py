"""Domain-agnostic DataFrame operators. Each stays distributed under heavy key skew."""
