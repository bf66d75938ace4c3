"""Rating, forecasting and clustering models trained on the conformed data."""
