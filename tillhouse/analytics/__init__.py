"""Sales, customer and product analytics built on the star schema."""
