"""Batch and streaming jobs for social media post data: pins, geolocation records and users."""

__version__ = "0.1.0"
