"""Reading, cleaning and writing the banking extracts."""
