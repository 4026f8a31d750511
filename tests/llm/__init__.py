"""Tests for the text operators. All texts, pages, URLs and chat turns are synthetic."""
