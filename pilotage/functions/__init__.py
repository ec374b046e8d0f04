"""Column functions: exact money arithmetic, name folding, legacy parsing, hashing, similarity."""
