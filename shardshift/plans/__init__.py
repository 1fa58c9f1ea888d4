"""End-to-end plans: migrate, resume and roll back tables, and dry-run planning."""
