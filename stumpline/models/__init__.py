"""Win-prediction models on MLlib: splits, folds, weights, classifiers and metrics."""
