"""Dashboard metrics computed from sales lines."""
