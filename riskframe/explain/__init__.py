"""Model explainability: feature importance and Shapley contributions."""
