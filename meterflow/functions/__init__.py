"""Column expressions shared by the operators: register decoding and threshold tests."""
