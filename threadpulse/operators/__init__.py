"""DataFrame-to-DataFrame building blocks: event flags, daily counts, topic balance,
constraint checks, dense ids, key-set joins, the delete cap and synthetic tables."""
