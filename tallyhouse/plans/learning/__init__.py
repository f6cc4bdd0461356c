"""Machine learning models trained on the sales data, for planning and master data cleanup."""
