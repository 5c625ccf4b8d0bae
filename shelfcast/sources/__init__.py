"""Reading sales and storing results."""
