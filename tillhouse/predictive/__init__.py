"""Models trained on warehouse data: segmentation, forecasting, recommendations and scoring."""
