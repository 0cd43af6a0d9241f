"""ETA, late-risk and impact models trained on the order features table."""
