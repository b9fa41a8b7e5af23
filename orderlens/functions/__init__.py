"""Column expressions shared by the jobs: decoding, patterns, word lists."""
