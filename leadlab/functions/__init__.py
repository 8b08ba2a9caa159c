"""Column expressions shared by the operators: payloads, text, dates, randomness."""
