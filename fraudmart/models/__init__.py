"""Scoring and segmentation models trained on transactions to detect fraud that fixed rules miss."""
