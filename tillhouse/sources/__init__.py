"""Where rows come from and go to: input tables, delivered CSV files and the warehouse's own tables."""
