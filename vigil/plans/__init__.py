"""Whole jobs: read, transform, write and report, as a data team schedules them."""
