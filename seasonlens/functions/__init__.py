"""Column expressions: dates and seasons, label cleaning, text keys and ratios."""
