"""Baseline models for evaluating the predictive power of the prepared spectra."""
