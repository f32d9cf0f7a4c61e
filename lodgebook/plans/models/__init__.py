"""Prediction, segmentation and scoring models trained on the collections."""
