"""End-to-end jobs that combine sources and operators and write their results to a warehouse."""
