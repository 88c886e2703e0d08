"""Models trained on user activity."""
