"""Pay, hiring and headcount reports built on the fact table."""
