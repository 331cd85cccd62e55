"""Tests for the wakeledger package."""
