"""Models trained on the catalogue and the loan log."""
