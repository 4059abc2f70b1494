"""Models for forecasting, propensity scoring, segmentation, recommendations and song embeddings."""
