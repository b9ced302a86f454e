"""Data preparation, training, persistence, scoring and explanation for the MLlib spike models."""
