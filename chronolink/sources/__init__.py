"""Readers and writers: XML page dumps, the yearly snapshot dataset, CSV
reports, the revision feed and graph exports."""
