"""DataFrame -> DataFrame building blocks used by the jobs in ``shoplane.plans``."""
