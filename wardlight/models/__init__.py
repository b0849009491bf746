"""Machine learning models: Isolation Forest, patient clustering and supervised predictors."""
