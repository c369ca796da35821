"""Full warehouse builds, layer by layer, and post-build audits."""
