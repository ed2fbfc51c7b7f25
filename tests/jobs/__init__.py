"""End-to-end job tests, from raw tables to published results."""
