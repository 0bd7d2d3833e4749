"""Column expressions shared by the operators: intervals, dates and text."""
