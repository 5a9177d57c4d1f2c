"""Cleaning jobs, reports, batch jobs and models over the three feeds."""
