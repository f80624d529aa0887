"""Tests for the tarnwatch library."""
