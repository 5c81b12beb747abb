"""Fraud detection rules and the evidence they evaluate."""
