"""Retention analytics and cancellation-risk models for subscription activity logs."""

__version__ = "0.1.0"
