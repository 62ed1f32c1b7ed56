"""Readers and writers: headed CSV, JSON-lines dumps with quarantine, and the review topic."""
