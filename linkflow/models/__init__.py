"""Models trained on the link graph and traffic data. All are seeded for reproducibility."""
