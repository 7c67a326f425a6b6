"""Tests for the corpus operators. All texts, insults, chat turns, addresses and corrupt files are synthetic."""
