"""Model training, persistence, versioning and evaluation."""
