"""DataFrame-to-DataFrame operators: staging, star schema, marts, insights,
evidence, catalog analytics and data-quality checks."""
