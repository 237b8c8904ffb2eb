"""Model training and scoring. Rows stay on the executors; only statistical moments and model weights are collected."""
