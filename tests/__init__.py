"""Tests for playmart."""
