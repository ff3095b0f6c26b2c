"""Read-only analyses of the data and of the models."""
