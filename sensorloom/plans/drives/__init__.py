"""Disk telemetry: daily health reports and remaining useful life prediction."""
