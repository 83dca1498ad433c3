"""Keyed, order-aware operators over readings and text."""
