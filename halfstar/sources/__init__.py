"""I/O for typed inputs, raw text files, stored tables and scratch space."""
