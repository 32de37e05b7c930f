"""Models trained on the profiles and the ranking."""
