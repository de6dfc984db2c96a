"""A dimensional HR warehouse on PySpark: loads, data marts, role-based views, audits, change feeds and models."""
