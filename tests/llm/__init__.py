"""Tests for the corpus operators. All text samples are synthetic."""
