"""Readers for document collections, applicant exports and CSV files."""
