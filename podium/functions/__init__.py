"""Column expressions: string normalising, message codec, numbers, scoring."""
