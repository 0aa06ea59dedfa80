"""Column expressions for timezone-naive timestamps, monetary amounts, text and CSV values."""
