"""Readers for the lake's tables and staged report files."""
