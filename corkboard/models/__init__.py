"""Models trained on the post data."""
