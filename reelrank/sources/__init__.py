"""Readers and writers for the raw tables and the files the jobs produce."""
