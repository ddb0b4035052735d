"""Column-expression helpers: text, numbers, geometry, schedules and packed fields."""
