"""Profile measures and outcomes, built from the activity logs."""
