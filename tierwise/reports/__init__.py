"""Read-only reports on the profiles, the ranking and the support desk."""
