"""Column expressions: text normalization, header and sample-line rules."""
