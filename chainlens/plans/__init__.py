"""Query plans: DataFrame-to-DataFrame functions, one per result of the report and its
companion analyses. ``chainlens.jobs`` binds them to the input tables of a folder."""
