"""Classifiers with distributed training and scoring, and hyperparameter search."""
