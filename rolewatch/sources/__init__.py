"""Data sources and sinks: job boards, the message topic, lookup files and stored logs."""
