"""Tests for the matchrank library."""
