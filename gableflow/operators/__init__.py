"""Reusable DataFrame operators. They take column names as arguments and do not depend on job-specific schemas."""
