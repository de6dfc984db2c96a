"""The dimensional model: tables, load rules, views and access control."""
