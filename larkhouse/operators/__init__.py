"""Generic DataFrame operators, parameterized by column names and thresholds, with no domain-specific logic."""
