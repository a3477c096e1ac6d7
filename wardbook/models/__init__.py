"""Models trained on the extracts. Each stores an evaluation report."""
