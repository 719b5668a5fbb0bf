"""Ready-made jobs over the feed tables, and reference SQL for them."""
