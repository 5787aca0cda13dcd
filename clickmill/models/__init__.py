"""Models trained on event data: scoring, segmentation, forecasting, recommendations and product embeddings."""
