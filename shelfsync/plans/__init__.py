"""End-to-end plans: fact export, article sync, the whole sync run, backfill."""
