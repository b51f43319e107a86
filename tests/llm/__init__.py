"""Tests for the corpus operators. All texts, pages, vectors and credentials here are synthetic."""
