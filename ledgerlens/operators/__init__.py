"""Domain operators: DataFrame-to-DataFrame steps that the reports are made of."""
