"""Column expressions for order outcomes, numbers, timestamps, locations and text."""
