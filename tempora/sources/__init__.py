"""Readers and writers: typed tables, `;`-separated station files and tuple text."""
