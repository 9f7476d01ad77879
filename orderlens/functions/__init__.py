"""Column expressions: exact measures, text keys and date parsing."""
