"""Forecasting, classification and segmentation models trained on swipe data."""
