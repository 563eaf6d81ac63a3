"""Column -> Column cleaners and the ordered rule tables they apply."""
