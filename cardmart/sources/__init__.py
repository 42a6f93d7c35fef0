"""Readers and writers: raw tables, report CSV folders, stored pages."""
