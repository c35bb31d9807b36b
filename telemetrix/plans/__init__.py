"""Multi-stage jobs: the feature table, target bookkeeping and scoring."""
