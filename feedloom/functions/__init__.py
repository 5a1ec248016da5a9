"""Column expressions shared by the operators: names, dates, money and URLs."""
