"""Machine learning models trained on articles and reads."""
