"""Train/test splitting, feature preprocessing, MLlib classifiers and evaluation metrics."""
