"""Models of plant phenology (leafing, flowering and fruiting) and climate."""
