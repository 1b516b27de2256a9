"""Models trained and scored on tracking events."""
