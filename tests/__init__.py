"""Test suite for statpanel."""
