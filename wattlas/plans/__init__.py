"""End-to-end jobs that write reports and maintain stored tables."""
