"""Table-level operators: cleaning, linkage, features, scenarios, recommendations."""
