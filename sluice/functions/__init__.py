"""Column expressions: strict parsing, tokenising, UTF-8 decoding and UTC time formatting."""
