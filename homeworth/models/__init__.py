"""Training, persistence, tracking and inference for price models."""
