"""Models trained on the Silver layer: potency, units, target clusters and target suggestions."""
