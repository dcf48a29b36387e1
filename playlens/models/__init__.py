"""Model training, persistence and loading, plus adapters for external models."""
