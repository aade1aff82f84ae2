"""Utilities for running jobs reliably at scale: scratch tables, skew-resistant joins and row numbering."""
