"""Column expressions shared by the operators: day parsing, code decoding and XML."""
