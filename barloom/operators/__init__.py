"""DataFrame-to-DataFrame transformations. They take no paths; ``barloom.plans`` composes them into jobs."""
