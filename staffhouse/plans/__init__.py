"""Load plans: multi-step jobs that load, refresh, merge and publish the warehouse."""
