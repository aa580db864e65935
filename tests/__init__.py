"""Test suite for claimloom."""
